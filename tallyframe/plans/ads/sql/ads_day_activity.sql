SELECT ad_id,
       count(event) AS total_interactions,
       count(*) FILTER (event = 'view') AS total_views,
       count(*) FILTER (event = 'click') AS total_clicks
FROM ads_data
WHERE event_date = DATE '2019-04-05'
GROUP BY ad_id
ORDER BY total_interactions DESC, ad_id NULLS LAST
