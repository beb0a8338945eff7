WITH clicks AS (
    SELECT * FROM ads_data WHERE event = 'click' AND event_date IS NOT NULL AND ad_id IS NOT NULL
), spike AS (
    SELECT event_date, count(*) AS all_clicks
    FROM clicks GROUP BY event_date ORDER BY all_clicks DESC, event_date LIMIT 1
), on_the_day AS (
    SELECT ad_id, event_date AS spike_date, count(*) AS spike_clicks,
           count(*) / all_clicks AS click_share, count(DISTINCT platform) AS platforms
    FROM clicks JOIN spike USING (event_date)
    GROUP BY ad_id, event_date, all_clicks
), compared AS (
    SELECT ad_id, spike_date, spike_clicks,
           (SELECT count(*) FROM clicks c
            WHERE c.ad_id = d.ad_id AND c.event_date = d.spike_date - 1) AS previous_clicks,
           click_share, platforms,
           NOT EXISTS (FROM ads_data a WHERE a.ad_id = d.ad_id AND a.event_date < d.spike_date) AS is_new
    FROM on_the_day d
)
SELECT * FROM compared
ORDER BY spike_clicks - previous_clicks DESC, ad_id
LIMIT 10
