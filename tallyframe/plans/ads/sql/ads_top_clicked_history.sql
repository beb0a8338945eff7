WITH leaders AS (
    SELECT ad_id
    FROM ads_data
    WHERE event = 'click' AND event_date = DATE '2019-04-05' AND ad_id IS NOT NULL
    GROUP BY ad_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, ad_id) <= 10
)
SELECT event_date, ad_id, count(event) AS count_events
FROM ads_data JOIN leaders USING (ad_id)
GROUP BY event_date, ad_id
ORDER BY ad_id, event_date NULLS LAST
