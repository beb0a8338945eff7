SELECT ad_id, first_click, first_view
FROM (SELECT ad_id, min(event_time) AS first_click FROM ads_data WHERE event = 'click' GROUP BY ad_id)
JOIN (SELECT ad_id, min(event_time) AS first_view FROM ads_data WHERE event = 'view' GROUP BY ad_id)
USING (ad_id)
WHERE first_click < first_view
ORDER BY first_click, ad_id
