SELECT event_date, platform,
       count(*) FILTER (event = 'view') AS count_views,
       count(*) FILTER (event = 'click') AS count_clicks
FROM ads_data
GROUP BY event_date, platform
ORDER BY platform NULLS LAST, event_date NULLS LAST
