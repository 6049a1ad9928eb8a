WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY key_id ORDER BY seq) + 9) // 10 AS batch_no
    FROM valid_keyed_numbers
)
SELECT key_id, batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
    try_cast(sum(value) AS BIGINT) AS total, max(value) AS largest,
    string_agg(' ' || value, '' ORDER BY seq) AS members
FROM numbered GROUP BY key_id, batch_no HAVING count(*) = 10
