WITH daily AS (
    SELECT event_date,
           sum(ad_cost) FILTER (event = 'view' AND ad_cost_type = 'CPM') / 1000 AS view_profit,
           sum(ad_cost) FILTER (event = 'click' AND ad_cost_type = 'CPC') AS click_profit
    FROM ads_data WHERE event_date IS NOT NULL AND ad_cost > 0 GROUP BY event_date
)
SELECT *, view_profit + click_profit AS total_profit
FROM daily
WHERE view_profit IS NOT NULL AND click_profit IS NOT NULL
ORDER BY total_profit DESC, event_date
