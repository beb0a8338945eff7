SELECT DISTINCT ad_id, target_audience_count, has_video
FROM ads_data
WHERE ad_id IS NOT NULL
