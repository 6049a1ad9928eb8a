WITH traded AS (
    SELECT stock, trade_date, epoch(minute_start)::BIGINT AS second, count(*) AS n_trades,
        sum(volume)::BIGINT AS total_volume, last(price ORDER BY ts, seq) AS close_price
    FROM plausible_trades GROUP BY ALL
), grid AS (
    SELECT stock, unnest(generate_series(min(second), max(second), 60)) AS second
    FROM traded GROUP BY stock, trade_date
)
SELECT grid.stock, to_timestamp(grid.second) AS window_start,
    if(grid.second = traded.second, n_trades, 0) AS n_trades,
    if(grid.second = traded.second, total_volume, 0) AS total_volume,
    close_price, ((grid.second - traded.second) // 60)::INT AS stale_minutes
FROM grid ASOF JOIN traded ON grid.stock = traded.stock AND grid.second >= traded.second
