WITH trials AS (SELECT *, unnest([0, 5, 30, 120, 600, 3600]) AS grace_seconds FROM clocked_trades)
SELECT stock, count(*) AS n_trades, grace_seconds,
    count(*) FILTER (epoch(seen_ts) - epoch(ts) > grace_seconds) AS n_dropped,
    n_dropped / n_trades AS dropped_share
FROM trials GROUP BY stock, grace_seconds
