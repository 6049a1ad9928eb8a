SELECT seq, employee_id, department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY arrived_at, seq) AS headcount,
    department_id || ' -> ' || headcount AS line
FROM valid_employees WHERE resigned_at IS NULL OR resigned_at >= arrived_at
