WITH spaced AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY stock ORDER BY ts, seq)) AS pause
    FROM plausible_trades
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 30_000_000) OVER (PARTITION BY stock ORDER BY ts, seq) AS burst
    FROM spaced
)
SELECT stock, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_trades,
    sum(volume)::BIGINT AS total_volume, max(price) AS max_price, min(price) AS min_price,
    first(pause ORDER BY ts, seq) // 1_000_000 AS quiet_seconds
FROM numbered GROUP BY stock, burst
