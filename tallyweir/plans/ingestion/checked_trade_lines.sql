-- Every trade line with its status and whatever its fields parse to.
WITH split AS (
    SELECT seq, arrived_at, coalesce(stock, 'DEFAULT') AS stock, string_split(line, ',') AS f
    FROM trade_lines
), typed AS (
    SELECT seq, arrived_at, stock, len(f) AS n_fields,
        CASE WHEN regexp_full_match(f[1], '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND f[1][7:] <> '0000'
            AND regexp_full_match(f[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(f[1] || f[2], '%d/%m/%Y%H:%M:%S') AT TIME ZONE 'UTC' END AS ts,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(f[3] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INT) END AS volume
    FROM split
)
SELECT * EXCLUDE (n_fields),
    CASE WHEN coalesce(n_fields, 0) < 4 THEN 'short' WHEN ts IS NULL THEN 'bad_time'
        WHEN price IS NULL THEN 'bad_price' WHEN volume IS NULL THEN 'bad_volume'
        ELSE 'ok' END AS status
FROM typed
