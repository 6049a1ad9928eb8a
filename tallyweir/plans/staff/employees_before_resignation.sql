SELECT seq, arrived_at, employee_id, employee_name, designation, department, department_id
FROM valid_employees WHERE resigned_at IS NULL OR resigned_at >= arrived_at
