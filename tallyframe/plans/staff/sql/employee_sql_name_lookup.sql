SELECT name, count(*) AS employees
FROM employee
WHERE salary > 5000 AND name IN ('Tom', 'Mark', 'Kate')
GROUP BY name
