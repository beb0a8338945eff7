WITH activity AS (
    SELECT ad_id,
           count(DISTINCT event_date) + max((event_date IS NULL)::INT) AS day_count,
           count(*) FILTER (event = 'click') / nullif(count(*) FILTER (event = 'view'), 0) AS ctr
    FROM ads_data GROUP BY ad_id
), earliest AS (
    SELECT * FROM ads_data
    QUALIFY row_number() OVER (
        PARTITION BY ad_id ORDER BY event_time, ad_cost_type, target_audience_count, has_video, ad_cost) = 1
)
SELECT ad_id, target_audience_count, has_video,
       (ad_cost_type IS NOT DISTINCT FROM 'CPM')::INT AS is_cpm,
       (ad_cost_type IS NOT DISTINCT FROM 'CPC')::INT AS is_cpc,
       ad_cost, day_count, ctr
FROM activity JOIN earliest USING (ad_id)
WHERE ctr IS NOT NULL
