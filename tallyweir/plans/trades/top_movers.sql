SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY abs(change_pct) DESC, stock)::INT AS pos,
    stock, curr_max AS max_price, change_pct
FROM five_minute_moves WHERE change_pct IS NOT NULL
QUALIFY pos <= 10
