SELECT event_time, ad_cost, ad_cost_type, platform, target_audience_count, client_union_id, campaign_union_id,
       has_video
FROM ads_data a
WHERE ad_id IS NOT NULL AND NOT EXISTS (FROM ads_data v WHERE v.ad_id = a.ad_id AND v.event = 'view')
