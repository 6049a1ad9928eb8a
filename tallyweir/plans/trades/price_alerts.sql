WITH baselines AS (
    SELECT stock, five_start,
        lag(max(price)) OVER (PARTITION BY stock ORDER BY five_start) AS prev_max
    FROM complete_trades GROUP BY stock, five_start
), so_far AS (
    SELECT *, max(price) OVER (PARTITION BY stock, five_start ORDER BY seq) AS curr_max
    FROM complete_trades
), tested AS (
    SELECT seq, stock, five_start AS window_start,
        first(ts) OVER (PARTITION BY stock, five_start, curr_max ORDER BY seq) AS peak_ts,
        prev_max, curr_max, (curr_max - prev_max) / nullif(prev_max, 0) * 100 AS change_pct
    FROM so_far JOIN baselines USING (stock, five_start)
)
SELECT * FROM tested WHERE abs(change_pct) > 5
