SELECT unnest(['four', 'single']) AS layout,
       least(unnest([4, 1]), n)::INT AS file_count,
       n AS line_count, n AS distinct_values, n * (n - 1) // 2 AS value_sum
FROM (SELECT count(*) AS n FROM employee)
