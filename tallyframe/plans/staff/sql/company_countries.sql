SELECT name, country
FROM company JOIN office ON company.id = office.company_id
GROUP BY name, country
ORDER BY name NULLS LAST, country NULLS LAST
