SELECT seq, arrived_at,
    epoch_ms(try_cast(regexp_extract(line, '^[0-9]{1,13}') AS BIGINT)) AT TIME ZONE 'UTC' AS ts,
    try_cast(split_part(line, ',', 2) AS INT) AS value
FROM timed_number_lines
WHERE regexp_matches(line, '^[0-9]{1,13},[+-]?[0-9]+(,|$)') AND value IS NOT NULL
