SELECT *
FROM (SELECT name, count(*) AS employees FROM employee GROUP BY name)
WHERE length(name) >= 4 AND employees >= 150
ORDER BY employees DESC, name
