WITH everything AS (
    SELECT stock, minute_start, price, volume, 'history' AS origin FROM complete_trades
    UNION ALL
    SELECT stock, minute_start, price, volume, 'feed' FROM clocked_trades
), minutes AS (
    SELECT stock, minute_start AS window_start, count(*) AS n_trades,
        max(price) AS max_price, min(price) AS min_price,
        max(volume) AS max_volume, min(volume) AS min_volume,
        lag(max(price)) OVER (PARTITION BY stock ORDER BY minute_start) AS old_price,
        if(count(DISTINCT origin) = 2, 'both', any_value(origin)) AS origin
    FROM everything GROUP BY stock, minute_start
)
SELECT * EXCLUDE (old_price, origin),
    if(old_price IS NULL, 0, (max_price - old_price) / nullif(old_price, 0) * 100)
        AS price_change_pct,
    origin
FROM minutes
