WITH spaced AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) AS pause
    FROM valid_keyed_numbers WINDOW w AS (PARTITION BY key_id ORDER BY arrived_at, seq)
), spells AS (
    SELECT *, count(*) FILTER (pause > 2_000_000) OVER w AS spell
    FROM spaced WINDOW w AS (PARTITION BY key_id ORDER BY arrived_at, seq)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY key_id, spell ORDER BY arrived_at, seq) - 1 AS place
    FROM spells
)
SELECT key_id, arg_min(seq, place) AS first_seq, arg_max(seq, place) AS last_seq,
    count(*)::INT AS n, try_cast(sum(value) AS BIGINT) AS total,
    if(count(*) = 10, 'full', 'idle') AS reason
FROM numbered GROUP BY key_id, spell, place // 10
