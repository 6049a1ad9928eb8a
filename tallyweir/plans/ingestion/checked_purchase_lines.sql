-- Every purchase line with its status and whatever its fields parse to.
WITH split AS (
    SELECT seq, arrived_at, string_split(line, ',') AS f FROM purchase_lines
), typed AS (
    SELECT seq, arrived_at, len(f) AS n_fields,
        CASE WHEN regexp_full_match(f[1], '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND f[1][7:] <> '0000'
            THEN try_strptime(f[1], '%d-%m-%Y')::DATE END AS purchase_date,
        f[2] AS month_name, f[3] AS category, f[4] AS product,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INT) END AS amount
    FROM split
)
SELECT *,
    CASE WHEN coalesce(n_fields, 0) < 5 THEN 'short' WHEN amount IS NULL THEN 'bad_amount'
        WHEN purchase_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM typed
