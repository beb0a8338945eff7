SELECT count(DISTINCT ad_id) AS unique_ads, count(DISTINCT campaign_union_id) AS unique_campaigns
FROM ads_data
