SELECT event_date,
       coalesce(sum(ad_cost) FILTER (event = 'view' AND ad_cost_type = 'CPM'), 0) / 1000
       + coalesce(sum(ad_cost) FILTER (event = 'click' AND ad_cost_type = 'CPC'), 0) AS profit
FROM ads_data
GROUP BY event_date
ORDER BY profit DESC, event_date NULLS LAST
