WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock ORDER BY window_start) AS window_no
    FROM five_minute_moves
), runs AS (
    SELECT *, window_no - row_number() OVER (PARTITION BY stock ORDER BY window_start) AS run
    FROM numbered WHERE abs(change_pct) > 5
)
SELECT stock, min(window_start) AS first_window, max(window_start) AS last_window,
    count(*) AS n_windows, count(*) FILTER (change_pct > 0) AS n_up,
    arg_min(prev_max, window_start) AS price_before, arg_max(curr_max, window_start) AS price_after,
    max(abs(change_pct)) AS peak_change_pct
FROM runs GROUP BY stock, run
