SELECT department_id, count(*) AS n_rows, count(*) FILTER (resigned_at IS NULL) AS active_rows,
    count(DISTINCT employee_id) AS n_people,
    count(DISTINCT employee_id) FILTER (resigned_at IS NOT NULL) AS resigned_people,
    resigned_people / n_people AS attrition_rate
FROM valid_employees GROUP BY department_id
