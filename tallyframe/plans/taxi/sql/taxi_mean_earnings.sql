SELECT sum(trip_total) / count(DISTINCT taxi_id) AS mean_earnings
FROM taxi_trips
WHERE taxi_id IS NOT NULL AND trip_total IS NOT NULL
