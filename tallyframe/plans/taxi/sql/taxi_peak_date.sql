SELECT (trip_start_timestamp + INTERVAL 3 HOUR)::DATE AS start_date, count(*) AS trips
FROM taxi_trips
GROUP BY start_date
ORDER BY trips DESC, start_date NULLS LAST
LIMIT 1
