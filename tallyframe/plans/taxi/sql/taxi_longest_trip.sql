SELECT trip_seconds, trip_miles
FROM taxi_trips
ORDER BY trip_seconds DESC NULLS LAST, trip_miles DESC NULLS LAST
LIMIT 1
