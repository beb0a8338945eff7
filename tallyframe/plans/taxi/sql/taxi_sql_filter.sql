SELECT *, CAST(hour(trip_start_timestamp + INTERVAL 3 HOUR) AS INTEGER) AS start_hour
FROM taxi_trips
WHERE start_hour >= 6 AND start_hour < 12
