WITH categories AS (
    SELECT passenger_id, nullif(sex, '') AS sex, coalesce(nullif(embarked, ''), 'S') AS port FROM passengers
), sexes AS (
    SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex)::INT - 1 AS sex_index
    FROM categories WHERE sex IS NOT NULL GROUP BY sex
), ports AS (
    SELECT port, row_number() OVER (ORDER BY count(*) DESC, port)::INT - 1 AS embarked_index
    FROM categories GROUP BY port
)
SELECT passenger_id, sex_index, embarked_index
FROM categories LEFT JOIN sexes USING (sex) JOIN ports USING (port)
