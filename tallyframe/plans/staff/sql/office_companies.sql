SELECT name, country
FROM company JOIN office ON company.id = office.company_id
