SELECT employee_id, employee_name, designation, department, department_id, seq AS last_seq,
    min(arrived_at) OVER (PARTITION BY employee_id) AS first_seen, resigned_at
FROM valid_employees
QUALIFY seq = max(seq) OVER (PARTITION BY employee_id)
