SELECT count(*) AS employees, max(salary) AS max_salary, min(salary) AS min_salary, avg(salary) AS avg_salary
FROM employee
