SELECT avg((platform = 'ios')::INT) AS ios,
       avg((platform = 'android')::INT) AS android,
       avg((platform = 'web')::INT) AS web,
       avg((platform IN ('ios', 'android', 'web'))::INT) AS check_total
FROM ads_data
WHERE event = 'view'
