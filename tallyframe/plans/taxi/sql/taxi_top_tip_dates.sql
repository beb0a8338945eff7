SELECT (trip_end_timestamp + INTERVAL 3 HOUR)::DATE AS end_date, sum(tips) AS total_tips
FROM taxi_trips
GROUP BY end_date
ORDER BY round(total_tips * 100) DESC NULLS LAST, end_date NULLS LAST
LIMIT 3
