WITH minutes AS (
    SELECT max(seq) AS seq, stock, minute_start AS window_start,
        max(price) AS max_price, min(price) AS min_price,
        max(volume) AS max_volume, min(volume) AS min_volume,
        lag(max(price)) OVER w AS old_price, lag(max(volume)::DOUBLE) OVER w AS old_volume
    FROM clocked_trades WHERE seen_ts IS NULL OR epoch(seen_ts) < epoch(minute_start) + 60
    GROUP BY stock, minute_start WINDOW w AS (PARTITION BY stock ORDER BY minute_start)
), kept AS (
    SELECT seq, stock, five_start AS window_start,
        max(price) OVER (PARTITION BY stock, five_start ORDER BY seq) AS max_price
    FROM clocked_trades WHERE seen_ts IS NULL OR epoch(seen_ts) < epoch(five_start) + 300
), baselines AS (
    SELECT stock, window_start,
        lag(max(max_price)) OVER (PARTITION BY stock ORDER BY window_start) AS old_price
    FROM kept GROUP BY stock, window_start
)
SELECT 'report' AS kind, * EXCLUDE (old_price, old_volume),
    if(old_price IS NULL, 0, (max_price - old_price) / nullif(old_price, 0) * 100)
        AS price_change_pct,
    if(old_volume IS NULL, 0, (max_volume - old_volume) / nullif(old_volume, 0) * 100)
        AS volume_change_pct
FROM minutes
UNION ALL BY NAME
SELECT 'alert' AS kind, kept.*,
    (max_price - old_price) / nullif(old_price, 0) * 100 AS price_change_pct
FROM kept JOIN baselines USING (stock, window_start) WHERE abs(price_change_pct) > 5
