WITH flagged AS (
    SELECT *, designation IS DISTINCT FROM lag(designation) OVER w
        OR department_id IS DISTINCT FROM lag(department_id) OVER w AS opens
    FROM valid_employees WINDOW w AS (PARTITION BY employee_id ORDER BY seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY seq) AS version_no
    FROM flagged
)
SELECT employee_id, version_no, designation, department_id, arg_min(arrived_at, seq) AS valid_from,
    lead(arg_min(arrived_at, seq)) OVER (PARTITION BY employee_id ORDER BY version_no) AS valid_to,
    count(*) AS n_lines
FROM numbered GROUP BY employee_id, version_no, designation, department_id
