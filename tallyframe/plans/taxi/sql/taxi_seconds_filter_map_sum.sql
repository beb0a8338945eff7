SELECT count(*) AS kept, (coalesce(sum(trip_seconds), 0) + 100 * count(*))::BIGINT AS total
FROM taxi_trips
WHERE abs(trip_seconds::BIGINT) > sqrt(1000)
