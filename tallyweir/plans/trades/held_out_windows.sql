-- The windows on which the forecasts are tested, with their true outcomes.
WITH cases AS (
    SELECT stock, window_start, abs(change_pct) > 5 AS alerted, ln(1 + volume) AS actual,
        lag(ln(1 + volume)) OVER (PARTITION BY stock ORDER BY window_start) AS previous
    FROM five_minute_moves QUALIFY previous IS NOT NULL
)
SELECT * FROM cases
QUALIFY dense_rank() OVER (ORDER BY window_start DESC)
    <= (count(DISTINCT window_start) OVER () + 4) // 5
