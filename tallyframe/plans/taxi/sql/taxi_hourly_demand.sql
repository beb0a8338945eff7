SELECT hour(trip_start_timestamp + INTERVAL 3 HOUR)::INT AS start_hour, count(*) AS trips
FROM taxi_trips
GROUP BY start_hour
ORDER BY start_hour NULLS LAST
