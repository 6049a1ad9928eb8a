SELECT seq, stock, ts, price, volume, seen_ts,
    (epoch(seen_ts) - epoch(ts))::BIGINT AS behind_seconds
FROM clocked_trades WHERE epoch(seen_ts) >= epoch(minute_start) + 60
