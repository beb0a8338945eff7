SELECT id, name, salary, left(name, 1) AS name_alias
FROM employee
