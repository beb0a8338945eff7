WITH rates AS (
    SELECT count(*) FILTER (event = 'click') / nullif(count(*) FILTER (event = 'view'), 0) AS rate
    FROM ads_data GROUP BY ad_id
)
SELECT avg(rate) AS ctr_mean, quantile_cont(rate, 0.5) AS ctr_median
FROM rates
WHERE rate > 0
