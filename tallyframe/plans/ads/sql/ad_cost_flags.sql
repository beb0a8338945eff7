SELECT ad_id,
       (ad_cost_type IS NOT DISTINCT FROM 'CPM')::INT AS cpm,
       (ad_cost_type IS NOT DISTINCT FROM 'CPC')::INT AS cpc
FROM ads_data
WHERE ad_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY event_time, ad_cost_type) = 1
