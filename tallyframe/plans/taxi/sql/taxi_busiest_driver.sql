SELECT taxi_id, count(*) AS trips
FROM taxi_trips
GROUP BY taxi_id
ORDER BY trips DESC, taxi_id NULLS LAST
LIMIT 1
