SELECT id, name, surname
FROM employee
QUALIFY salary::HUGEINT * count(salary) OVER () > sum(salary) OVER ()
