WITH totals AS (
    SELECT taxi_id, count(*) AS trips, sum(trip_miles) AS miles, sum(trip_total) AS earnings
    FROM taxi_trips WHERE taxi_id IS NOT NULL GROUP BY taxi_id
)
SELECT taxi_id,
       (SELECT min(car_model) FROM taxi_cars c WHERE c.taxi_id = totals.taxi_id) AS car_model,
       trips, miles, earnings,
       earnings / nullif(avg(earnings) OVER (), 0) AS earnings_ratio
FROM totals
