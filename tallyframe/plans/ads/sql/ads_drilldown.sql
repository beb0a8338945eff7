SELECT event_date, platform,
       count(*) FILTER (event = 'click') AS count_clicks,
       count(*) FILTER (event = 'view') AS count_views
FROM ads_data
WHERE ad_id = 112583
GROUP BY event_date, platform
ORDER BY platform NULLS LAST, event_date NULLS LAST
