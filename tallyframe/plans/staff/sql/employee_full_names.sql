SELECT id, coalesce(name, '') || ' ' || coalesce(surname, '') AS full_name
FROM employee
