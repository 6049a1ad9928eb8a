SELECT seq, arrived_at, try_cast(split_part(line, ',', 1) AS BIGINT) AS key_id,
    try_cast(split_part(line, ',', 2) AS BIGINT) AS value
FROM keyed_number_lines
WHERE regexp_matches(line, '^[+-]?[0-9]+,[+-]?[0-9]+(,|$)')
    AND key_id IS NOT NULL AND value IS NOT NULL
