SELECT * FROM complete_trades WHERE price > 0 AND volume >= 0
