WITH lines AS (
    SELECT 'person_lines' AS feed, seq, line FROM person_lines
    UNION ALL SELECT 'location_lines', seq, line FROM location_lines
    UNION ALL SELECT 'keyed_number_lines', seq, line FROM keyed_number_lines
    UNION ALL SELECT 'timed_number_lines', seq, line FROM timed_number_lines
    UNION ALL SELECT 'number_lines', NULL, line FROM number_lines
), split AS (
    SELECT feed, seq, string_split(line, ',') AS f,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS one,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS two
    FROM lines
)
SELECT feed, seq, coalesce(CASE
    WHEN f IS NULL THEN 'short'
    WHEN feed = 'number_lines' THEN
        CASE WHEN len(f) > 1 THEN 'long' WHEN try_cast(one AS INT) IS NULL THEN 'bad_number' END
    WHEN len(f) < 2 THEN 'short'
    WHEN feed = 'timed_number_lines' THEN
        CASE WHEN NOT regexp_full_match(f[1], '[0-9]{1,13}') THEN 'bad_ts'
            WHEN try_cast(two AS INT) IS NULL THEN 'bad_value' END
    WHEN feed = 'keyed_number_lines' THEN
        CASE WHEN one IS NULL THEN 'bad_key_id' WHEN two IS NULL THEN 'bad_value' END
    WHEN one IS NULL THEN 'bad_person_id'
    WHEN f[2] = '' THEN if(feed = 'person_lines', 'bad_person_name', 'bad_place')
END, 'ok') AS status
FROM split
