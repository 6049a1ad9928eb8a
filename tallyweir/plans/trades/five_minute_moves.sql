WITH maxima AS (
    SELECT stock, five_start AS window_start, max(price) AS curr_max, sum(volume) AS volume
    FROM plausible_trades GROUP BY ALL
), linked AS (
    SELECT *, lag(curr_max) OVER (PARTITION BY stock ORDER BY window_start) AS prev_max FROM maxima
)
SELECT *, (curr_max - prev_max) / prev_max * 100 AS change_pct FROM linked
