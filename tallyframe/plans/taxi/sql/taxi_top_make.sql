SELECT regexp_extract(car_model, '^[^ ]*') AS make, count(*) AS cars
FROM taxi_cars
GROUP BY make
ORDER BY cars DESC, make NULLS LAST
LIMIT 1
