WITH pending AS (
    SELECT key_id, value FROM valid_keyed_numbers
    QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY seq DESC)
        <= count(*) OVER (PARTITION BY key_id) % 10
)
SELECT key_id, count(*)::INT AS n_pending, try_cast(sum(value) AS BIGINT) AS pending_total
FROM pending GROUP BY key_id
