WITH all_lines AS (
    SELECT 'trade_lines' AS feed, 4 AS expected, arrived_at, line FROM trade_lines
    UNION ALL SELECT 'purchase_lines', 5, arrived_at, line FROM purchase_lines
    UNION ALL SELECT 'employee_lines', 5, arrived_at, line FROM employee_lines
    UNION ALL SELECT 'resignation_lines', 5, arrived_at, line FROM resignation_lines
    UNION ALL SELECT 'person_lines', 2, arrived_at, line FROM person_lines
    UNION ALL SELECT 'location_lines', 2, arrived_at, line FROM location_lines
    UNION ALL SELECT 'keyed_number_lines', 2, arrived_at, line FROM keyed_number_lines
    UNION ALL SELECT 'timed_number_lines', 2, arrived_at, line FROM timed_number_lines
)
SELECT feed, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_lines,
    count(*) FILTER (coalesce(line, '') = '') AS n_blank,
    count(*) FILTER (line <> '' AND len(string_split(line, ',')) < expected) AS n_short,
    count(*) FILTER (len(string_split(line, ',')) > expected) AS n_extra,
    count(DISTINCT nullif(line, '')) AS n_distinct,
    max(length(nullif(line, '')))::INT AS max_chars
FROM all_lines
GROUP BY ALL
