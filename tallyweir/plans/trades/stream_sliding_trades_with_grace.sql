WITH placed AS (
    SELECT *, to_timestamp(epoch(minute_start) - unnest([0, 60, 120, 180, 240])) AS window_start
    FROM clocked_trades WHERE seen_ts IS NULL OR epoch(seen_ts) - epoch(ts) <= 120
)
SELECT stock, window_start, count(*) AS n_trades, sum(volume)::BIGINT AS total_volume,
    max(price) AS max_price, min(price) AS min_price
FROM placed GROUP BY ALL
