WITH followed AS (
    SELECT move.stock, change_pct,
        (last(later.price ORDER BY later.ts, later.seq) - prev_max) / prev_max * 100 AS lasting_pct
    FROM five_minute_moves AS move
    LEFT JOIN plausible_trades AS later ON later.stock = move.stock
        AND epoch_us(later.ts) >= epoch_us(window_start) + 300_000_000
        AND epoch_us(later.ts) < epoch_us(window_start) + 1_200_000_000
    WHERE abs(change_pct) > 1
    GROUP BY move.stock, window_start, change_pct, prev_max
), trials AS (
    SELECT *, unnest([1, 2, 5, 10, 20])::DOUBLE AS threshold_pct FROM followed
)
SELECT stock, threshold_pct, count(*) AS n_alerts, count(lasting_pct) AS n_followed,
    count(*) FILTER (lasting_pct / change_pct >= 0.5) AS n_lasting
FROM trials WHERE abs(change_pct) > threshold_pct GROUP BY ALL
