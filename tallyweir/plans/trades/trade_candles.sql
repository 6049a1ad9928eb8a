WITH widened AS (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM plausible_trades)
SELECT width_minutes, stock,
    to_timestamp(floor(epoch(ts) / (60 * width_minutes)) * 60 * width_minutes) AS window_start,
    first(price ORDER BY ts, seq) AS open_price, max(price) AS max_price, min(price) AS min_price,
    last(price ORDER BY ts, seq) AS close_price, count(*) AS n_trades,
    sum(volume)::BIGINT AS total_volume, sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM widened GROUP BY ALL
