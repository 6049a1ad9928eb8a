WITH counted AS (
    SELECT person_id, 'person' AS kind FROM valid_persons
    UNION ALL SELECT person_id, 'location' FROM valid_locations
    UNION ALL SELECT person_id, 'pair' FROM person_location_window_join
)
SELECT person_id, count(*) FILTER (kind = 'person') AS person_rows,
    count(*) FILTER (kind = 'location') AS location_rows,
    count(*) FILTER (kind = 'pair') AS window_pairs,
    person_rows * location_rows - window_pairs AS missed_pairs,
    CASE WHEN person_rows = 0 THEN 'no_person' WHEN location_rows = 0 THEN 'no_location'
        WHEN window_pairs > 0 THEN 'matched' ELSE 'missed' END AS status
FROM counted GROUP BY person_id
