SELECT name, count(*) AS employees
FROM employee
WHERE name IS NOT NULL
GROUP BY name
ORDER BY employees DESC, name
LIMIT 3
