SELECT seq, employee_id, department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY seq) AS headcount,
    department_id || ' -> ' || headcount AS line
FROM active_employees
