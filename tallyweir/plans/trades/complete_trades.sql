-- The historical trades with every field and a finite price, and their windows.
SELECT *,
    to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
    to_timestamp(floor(epoch(ts) / 300) * 300) AS five_start,
    (ts AT TIME ZONE 'UTC')::DATE AS trade_date
FROM trades
WHERE stock IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL AND isfinite(price)
