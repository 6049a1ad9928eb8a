SELECT jump.seq, jump.stock, jump.ts,
    (epoch_us(jump.ts) - epoch_us(jump.arrived_at)) // 1_000_000 AS ahead_seconds,
    count(*) AS n_made_late
FROM clocked_trades AS jump
JOIN late_trade_audit AS late ON late.stock = jump.stock AND late.seen_ts = jump.ts
WHERE jump.minute_start > jump.arrived_at AND (jump.seen_ts IS NULL OR jump.ts > jump.seen_ts)
GROUP BY ALL
