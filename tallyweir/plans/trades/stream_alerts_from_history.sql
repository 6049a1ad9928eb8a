WITH baselines AS (
    SELECT stock, five_start AS window_start, max(price) AS curr_max, true AS is_history
    FROM complete_trades GROUP BY stock, five_start
    QUALIFY five_start = max(five_start) OVER (PARTITION BY stock)
), windows AS (
    SELECT * FROM baselines
    UNION ALL
    SELECT stock, five_start, max(price), false
    FROM clocked_trades LEFT JOIN baselines USING (stock)
    WHERE (window_start IS NULL OR five_start > window_start)
        AND (seen_ts IS NULL OR epoch(seen_ts) < epoch(five_start) + 300)
    GROUP BY stock, five_start
)
SELECT stock, window_start, lag(curr_max) OVER w AS prev_max, curr_max,
    (curr_max - prev_max) / nullif(prev_max, 0) * 100 AS change_pct,
    lag(is_history) OVER w AS from_history
FROM windows WINDOW w AS (PARTITION BY stock ORDER BY window_start)
QUALIFY abs(change_pct) > 5
