SELECT car_model, count(*) AS trips
FROM taxi_trips JOIN taxi_cars USING (taxi_id)
GROUP BY car_model
ORDER BY trips DESC, car_model NULLS LAST
LIMIT 1
