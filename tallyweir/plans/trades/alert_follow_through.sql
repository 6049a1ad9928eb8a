SELECT alert.stock, window_start, change_pct, count(later.seq) AS n_trades,
    last(later.price ORDER BY later.ts, later.seq) AS last_price,
    (last_price - prev_max) / prev_max * 100 AS lasting_pct
FROM five_minute_moves AS alert
LEFT JOIN plausible_trades AS later ON later.stock = alert.stock
    AND epoch_us(later.ts) >= epoch_us(window_start) + 300_000_000
    AND epoch_us(later.ts) < epoch_us(window_start) + 1_200_000_000
WHERE abs(change_pct) > 5
GROUP BY alert.stock, window_start, change_pct, prev_max
