-- The alerts per window without their message, in which numbers may be spelt in several ways.
WITH peaks AS (
    SELECT stock, five_start AS window_start, first(ts ORDER BY price DESC, seq) AS peak_ts,
        lag(max(price)) OVER (PARTITION BY stock ORDER BY five_start) AS prev_max,
        max(price) AS curr_max
    FROM complete_trades GROUP BY stock, five_start
)
SELECT *, (curr_max - prev_max) / nullif(prev_max, 0) * 100 AS change_pct
FROM peaks WHERE abs(change_pct) > 5
