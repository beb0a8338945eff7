SELECT 'trip_total' AS column_name, count(trip_total) AS value_count, avg(trip_total) AS mean_value,
       stddev_samp(trip_total) AS stddev_value, min(trip_total) AS min_value, max(trip_total) AS max_value
FROM taxi_trips
UNION ALL
SELECT 'trip_miles', count(trip_miles), avg(trip_miles), stddev_samp(trip_miles), min(trip_miles), max(trip_miles)
FROM taxi_trips
