WITH split AS (SELECT seq, arrived_at, string_split(line, ',') AS f FROM location_lines)
SELECT seq, arrived_at, try_cast(f[1] AS BIGINT) AS person_id, f[2] AS place
FROM split WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND person_id IS NOT NULL AND f[2] <> ''
