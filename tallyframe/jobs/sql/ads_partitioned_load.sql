SELECT event_date,
       CASE WHEN event_date IS NULL THEN 'no_date'
            WHEN ad_id IS NULL THEN 'no_ad'
            WHEN event IS NULL OR event NOT IN ('view', 'click') THEN 'bad_event'
            ELSE 'loaded' END AS status,
       count(*) AS row_count
FROM ads_data
GROUP BY event_date, status
