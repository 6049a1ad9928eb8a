-- What the stocks are clustered by.
WITH minutes AS (
    SELECT stock, max(price) AS high,
        lag(max(price)) OVER (PARTITION BY stock ORDER BY minute_start) AS old_high
    FROM plausible_trades GROUP BY stock, minute_start
), swings AS (
    SELECT stock, median(abs((high - old_high) / old_high * 100)) AS volatility
    FROM minutes GROUP BY stock HAVING count(*) >= 10
)
SELECT stock, ln(count(*)) AS activity, avg(ln(1 + volume::BIGINT)) AS trade_size, volatility
FROM plausible_trades JOIN swings USING (stock) GROUP BY ALL
