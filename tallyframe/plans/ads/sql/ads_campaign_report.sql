SELECT client_union_id, campaign_union_id,
       count(DISTINCT ad_id) AS unique_ads,
       count(*) FILTER (event = 'view') AS count_views,
       count(*) FILTER (event = 'click') AS count_clicks,
       count_clicks / nullif(count_views, 0) AS ctr,
       coalesce(sum(ad_cost) FILTER (event = 'view' AND ad_cost_type = 'CPM'), 0) / 1000
       + coalesce(sum(ad_cost) FILTER (event = 'click' AND ad_cost_type = 'CPC'), 0) AS profit
FROM ads_data
GROUP BY client_union_id, campaign_union_id
