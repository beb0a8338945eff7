SELECT count(*) AS trips,
       count(*) FILTER (hour(trip_start_timestamp + INTERVAL 3 HOUR) BETWEEN 6 AND 11) AS morning_trips
FROM taxi_trips
