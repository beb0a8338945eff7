SELECT payment_type, count(*) AS trips
FROM taxi_trips
GROUP BY payment_type
ORDER BY trips, payment_type NULLS LAST
LIMIT 1
