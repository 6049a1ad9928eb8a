SELECT seq, employee_id, employee_name, designation, department, department_id
FROM valid_employees WHERE resigned_at IS NULL
