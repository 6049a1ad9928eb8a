WITH flagged AS (
    SELECT *, coalesce(epoch(seen_ts) >= epoch(minute_start) + 60, false) AS is_late
    FROM clocked_trades
)
SELECT stock, minute_start AS window_start,
    count(*) FILTER (NOT is_late) AS n_live, count(*) FILTER (is_late) AS n_late,
    max(price) FILTER (NOT is_late) AS live_max_price, max(price) AS final_max_price,
    max(volume) FILTER (NOT is_late) AS live_max_volume, max(volume) AS final_max_volume,
    live_max_price IS DISTINCT FROM final_max_price
        OR live_max_volume IS DISTINCT FROM final_max_volume AS restated
FROM flagged GROUP BY stock, minute_start HAVING n_late > 0
