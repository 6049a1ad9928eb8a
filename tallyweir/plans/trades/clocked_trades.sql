-- The valid live trades with their windows and the greatest time that their stock had sent before.
SELECT *,
    to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
    to_timestamp(floor(epoch(ts) / 300) * 300) AS five_start,
    max(ts) OVER (
        PARTITION BY stock ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen_ts
FROM valid_trades
