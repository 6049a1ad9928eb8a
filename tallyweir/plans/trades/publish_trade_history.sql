SELECT 'report' AS kind, stock, date_trunc('second', first_ts) AS first_ts,
    date_trunc('second', last_ts) AS last_ts, NULL::TIMESTAMPTZ AS peak_ts, NULL::DOUBLE AS prev_max,
    max_price, min_price, max_volume, min_volume, price_change_pct, volume_change_pct
FROM trade_report
UNION ALL
SELECT 'alert', stock, NULL, NULL, date_trunc('second', peak_ts), prev_max,
    curr_max, NULL, NULL, NULL, change_pct, NULL
FROM price_alerts
