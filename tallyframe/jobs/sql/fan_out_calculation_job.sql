SELECT id, salary AS input_value,
       try_cast(product + 5 AS BIGINT) AS result1,
       try_cast(product + 10 AS BIGINT) AS result2
FROM (SELECT *, try_cast(25 * salary::HUGEINT AS BIGINT)::HUGEINT AS product FROM employee)
