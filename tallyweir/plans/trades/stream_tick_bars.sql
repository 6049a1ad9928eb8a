WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY stock ORDER BY seq) - 1) // 10 + 1 AS bar_no
    FROM valid_trades WHERE isfinite(price) AND price > 0 AND volume >= 0
)
SELECT stock, bar_no, min(seq) AS first_seq, max(seq) AS last_seq,
    arg_min(price, seq) AS open_price, arg_max(price, seq) AS close_price,
    max(price) AS max_price, min(price) AS min_price, sum(volume)::BIGINT AS total_volume
FROM numbered GROUP BY ALL HAVING count(*) = 10
