SELECT count(*) FILTER (salary > 5000) AS over_5000,
       count(*) FILTER (salary BETWEEN 5001 AND 7999) AS inside_band,
       count(salary) - inside_band AS outside_band,
       count(*) FILTER (name = 'Tom') AS named_tom,
       count(*) FILTER (name IN ('Tom', 'Mark', 'Kate')) AS named_in_list,
       count(*) FILTER (starts_with(name, 'A')) AS starts_with_a,
       count(*) FILTER (starts_with(name, 'A') AND length(name) = 4) AS a_and_four_long,
       count(*) FILTER (length(name) = 4) AS four_long
FROM employee
