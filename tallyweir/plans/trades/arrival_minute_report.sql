WITH minutes AS (
    SELECT stock, to_timestamp(floor(epoch(arrived_at) / 60) * 60) AS window_start,
        max(price) AS max_price, min(price) AS min_price,
        max(volume) AS max_volume, min(volume) AS min_volume
    FROM valid_trades GROUP BY ALL
), linked AS (
    SELECT *, lag(max_price) OVER w AS old_price, lag(max_volume::DOUBLE) OVER w AS old_volume
    FROM minutes WINDOW w AS (PARTITION BY stock ORDER BY window_start)
)
SELECT * EXCLUDE (old_price, old_volume),
    if(old_price IS NULL, 0, (max_price - old_price) / nullif(old_price, 0) * 100)
        AS price_change_pct,
    if(old_volume IS NULL, 0, (max_volume - old_volume) / nullif(old_volume, 0) * 100)
        AS volume_change_pct
FROM linked
