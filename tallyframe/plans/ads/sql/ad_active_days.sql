SELECT ad_id, count(DISTINCT event_date) + max((event_date IS NULL)::INT) AS day_count
FROM ads_data
WHERE ad_id IS NOT NULL
GROUP BY ad_id
