WITH compared AS (
    SELECT *, max(price) OVER w AS high, min(price) OVER w AS low
    FROM plausible_trades
    WINDOW w AS (
        PARTITION BY stock, trade_date ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), broken AS (
    SELECT seq, stock, trade_date, if(price > high, 'high', 'low') AS kind, price,
        if(price > high, high, low) AS old_price
    FROM compared WHERE price > high OR price < low
), first_at_price AS (
    SELECT stock, trade_date, price AS old_price, min(seq) AS old_seq
    FROM plausible_trades GROUP BY ALL
)
SELECT broken.*, old_seq FROM broken JOIN first_at_price USING (stock, trade_date, old_price)
