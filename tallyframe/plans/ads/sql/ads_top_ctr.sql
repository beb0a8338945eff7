WITH per_ad AS (
    SELECT ad_id,
           count(*) FILTER (event = 'click') AS count_clicks,
           count(*) FILTER (event = 'view') AS count_views
    FROM ads_data GROUP BY ad_id
)
SELECT *, count_clicks / count_views AS ctr
FROM per_ad
WHERE least(count_clicks, count_views) > 0
ORDER BY ctr DESC, ad_id NULLS LAST
LIMIT 10
