SELECT count(*) AS drivers
FROM (SELECT taxi_id FROM taxi_trips GROUP BY taxi_id HAVING round(sum(trip_miles), 6) > 1000)
