SELECT id, salary AS input_value,
       try_cast(try_cast(25 * salary::HUGEINT AS BIGINT)::HUGEINT + 5 AS BIGINT) AS result
FROM employee
