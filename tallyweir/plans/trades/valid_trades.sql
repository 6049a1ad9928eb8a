SELECT * EXCLUDE (status) FROM checked_trade_lines WHERE status = 'ok'
