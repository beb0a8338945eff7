WITH names AS (
    SELECT column_name FROM (DESCRIBE passengers) WHERE column_name <> 'passenger_id'
), cells AS (
    SELECT passenger_id, column_name, nullif(raw, '') AS cell,
           CASE WHEN regexp_full_match(raw, '[0-9]+(\.[0-9]+)?') THEN raw::DOUBLE END AS number
    FROM passengers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE passenger_id)))
)
SELECT column_name, count(cell) AS filled_cells, count(passenger_id) - count(cell) AS missing_cells,
       count(DISTINCT cell) AS distinct_values, min(cell) AS min_text, max(cell) AS max_text,
       avg(number) AS mean_value, stddev_samp(number) AS stddev_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
