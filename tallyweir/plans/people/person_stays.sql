WITH reports AS (
    SELECT DISTINCT * FROM valid_locations
), flagged AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY person_id ORDER BY seq) AS moved
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY person_id ORDER BY seq) AS stay_no
    FROM flagged
)
SELECT person_id, stay_no, place, arg_min(arrived_at, seq) AS arrived_at,
    lead(arg_min(arrived_at, seq)) OVER (PARTITION BY person_id ORDER BY stay_no) AS left_at,
    count(*) AS n_reports
FROM numbered GROUP BY person_id, stay_no, place
