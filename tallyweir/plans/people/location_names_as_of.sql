WITH places AS (SELECT DISTINCT * FROM valid_locations)
SELECT l.seq, l.person_id, place, l.arrived_at, person_name, p.seq AS person_seq
FROM places AS l
LEFT JOIN valid_persons AS p ON p.person_id = l.person_id AND p.arrived_at <= l.arrived_at
QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY p.arrived_at DESC, p.seq DESC) = 1
