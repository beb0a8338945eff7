WITH rates AS (
    SELECT has_video, count(*) FILTER (event = 'click') / nullif(count(*) FILTER (event = 'view'), 0) AS rate
    FROM ads_data GROUP BY ad_id, has_video, platform
)
SELECT has_video, avg(rate) AS ctr_avg, quantile_cont(rate, 0.5) AS ctr_median
FROM rates
WHERE rate IS NOT NULL
GROUP BY has_video
ORDER BY has_video NULLS LAST
