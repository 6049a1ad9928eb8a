SELECT * EXCLUDE (arrived_at) FROM checked_staff_lines WHERE status = 'ok'
UNION ALL BY NAME
SELECT feed, seq, status FROM checked_staff_lines WHERE status <> 'ok'
