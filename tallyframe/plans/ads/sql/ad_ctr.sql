SELECT ad_id,
       count(*) FILTER (event = 'click') AS count_clicks,
       count(*) FILTER (event = 'view') AS count_views,
       count_clicks / nullif(count_views, 0) AS ctr
FROM ads_data
WHERE ad_id IS NOT NULL
GROUP BY ad_id
