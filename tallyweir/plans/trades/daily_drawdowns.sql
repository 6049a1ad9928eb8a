WITH compared AS (
    SELECT *, max(price) OVER w AS high, min(price) OVER w AS low
    FROM plausible_trades WINDOW w AS (PARTITION BY stock, trade_date ORDER BY seq)
)
SELECT stock, trade_date, count(*) AS n_trades,
    min((price - high) / high * 100) AS drawdown_pct, max((price - low) / low * 100) AS run_up_pct
FROM compared GROUP BY ALL
