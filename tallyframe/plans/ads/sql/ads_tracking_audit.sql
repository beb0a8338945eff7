WITH first_views AS (
    SELECT ad_id, platform, min(event_time) AS first_view FROM ads_data WHERE event = 'view' GROUP BY ad_id, platform
), clicks AS (
    SELECT c.*, (first_view <= event_time) IS NOT TRUE AS suspect
    FROM ads_data c LEFT JOIN first_views v ON v.ad_id = c.ad_id AND v.platform IS NOT DISTINCT FROM c.platform
    WHERE event = 'click' AND c.ad_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date, platform,
       count(*) AS count_clicks,
       count(*) FILTER (suspect) AS suspect_clicks,
       count(DISTINCT ad_id) FILTER (suspect) AS suspect_ads,
       coalesce(sum(ad_cost) FILTER (suspect AND ad_cost_type = 'CPC'), 0) AS suspect_cost
FROM clicks
GROUP BY event_date, platform
