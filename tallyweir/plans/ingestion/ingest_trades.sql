SELECT every.seq, every.stock, every.status, valid.ts, valid.price, valid.volume
FROM checked_trade_lines AS every LEFT JOIN valid_trades AS valid USING (seq)
