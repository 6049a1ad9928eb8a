-- Every employee and resignation line with its status and fields.
WITH split AS (
    SELECT 'employee_lines' AS feed, seq, arrived_at, string_split(line, ',') AS f
    FROM employee_lines
    UNION ALL
    SELECT 'resignation_lines', seq, arrived_at, string_split(line, ',') FROM resignation_lines
)
SELECT feed, seq, arrived_at, CASE WHEN f[5] <> '' THEN 'ok' ELSE 'short' END AS status,
    f[1] AS employee_id, f[2] AS employee_name, f[3] AS designation, f[4] AS department,
    f[5] AS department_id
FROM split
