WITH typed AS (
    SELECT passenger_id, nullif(embarked, '') AS port,
           CASE WHEN regexp_full_match(age, '[0-9]+(\.[0-9]+)?') THEN age::DOUBLE END AS years,
           CASE WHEN regexp_full_match(sibsp, '[0-9]{1,9}') THEN sibsp::INT END AS sibsp,
           CASE WHEN regexp_full_match(parch, '[0-9]{1,9}') THEN parch::INT END AS parch
    FROM passengers
)
SELECT passenger_id, coalesce(years, round_even(avg(years) OVER (), 0)) AS age, coalesce(port, 'S') AS embarked,
       sibsp, parch, sibsp + parch AS family_size, (sibsp + parch IS NOT DISTINCT FROM 0)::INT AS alone
FROM typed
