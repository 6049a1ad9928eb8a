WITH named AS (
    SELECT seq, coalesce(stock, 'DEFAULT') AS stock, arrived_at, line
    FROM trade_lines WHERE line IS NOT NULL
)
SELECT * FROM named
WINDOW w AS (PARTITION BY stock, line ORDER BY arrived_at, seq)
QUALIFY coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) > 300_000_000, true)
