SELECT ad_id,
       coalesce(string_agg(DISTINCT platform, ',' ORDER BY platform), '') AS platforms_list,
       count(event) AS number_misclicks
FROM ads_data a
WHERE ad_id IS NOT NULL AND NOT EXISTS (FROM ads_data v WHERE v.ad_id = a.ad_id AND v.event = 'view')
GROUP BY ad_id
