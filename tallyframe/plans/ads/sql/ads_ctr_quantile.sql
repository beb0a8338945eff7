WITH rates AS (
    SELECT count(*) FILTER (event = 'click') / nullif(count(*) FILTER (event = 'view'), 0) AS rate
    FROM ads_data WHERE event_date = DATE '2019-04-04' GROUP BY ad_id
)
SELECT quantile_cont(rate, 0.95) AS q95 FROM rates
