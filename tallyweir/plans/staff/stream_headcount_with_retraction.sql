SELECT department_id, count(*) AS headcount
FROM employee_roster_merge WHERE resigned_at IS NULL GROUP BY department_id
