-- The valid employee lines, each with the arrival of the first resignation of its id.
WITH notices AS (
    SELECT employee_id, min(arrived_at) AS resigned_at
    FROM checked_staff_lines WHERE feed = 'resignation_lines' AND status = 'ok' GROUP BY ALL
)
SELECT * EXCLUDE (feed, status)
FROM checked_staff_lines LEFT JOIN notices USING (employee_id)
WHERE feed = 'employee_lines' AND status = 'ok'
