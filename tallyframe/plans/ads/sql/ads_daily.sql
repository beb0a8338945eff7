SELECT event_date,
       count(event) AS count_events,
       count(*) FILTER (event = 'view') AS count_views,
       count(*) FILTER (event = 'click') AS count_clicks
FROM ads_data
GROUP BY event_date
