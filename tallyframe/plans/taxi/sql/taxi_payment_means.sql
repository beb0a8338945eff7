SELECT avg(trip_seconds) AS avg_trip_seconds, avg(trip_miles) AS avg_trip_miles, avg(fare) AS avg_fare,
       avg(tips) AS avg_tips, avg(trip_total) AS avg_trip_total
FROM taxi_trips
WHERE payment_type = 'Cash'
