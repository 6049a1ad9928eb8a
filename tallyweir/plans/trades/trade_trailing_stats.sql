SELECT seq, stock, ts, count(*) OVER w AS n_trades, (sum(volume) OVER w)::BIGINT AS total_volume,
    max(price) OVER w AS max_price, (price - max_price) / max_price * 100 AS drop_pct
FROM plausible_trades
WINDOW w AS (
    PARTITION BY stock ORDER BY epoch_us(ts) RANGE BETWEEN 299_999_999 PRECEDING AND CURRENT ROW
)
