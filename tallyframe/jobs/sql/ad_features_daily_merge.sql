SELECT ad_id,
       count(*) FILTER (event = 'view') AS count_views,
       count(*) FILTER (event = 'click') AS count_clicks,
       count_clicks / nullif(count_views, 0) AS ctr,
       count(DISTINCT event_date) + max((event_date IS NULL)::INT) AS day_count,
       min(event_time) AS first_seen
FROM ads_data
WHERE ad_id IS NOT NULL
GROUP BY ad_id
