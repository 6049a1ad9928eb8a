WITH arrivals AS (
    SELECT DISTINCT coalesce(stock, 'DEFAULT') AS stock, arrived_at AS last_seen FROM trade_lines
)
SELECT *, last_seen + INTERVAL 5 MINUTES AS alarm_at,
    lead(last_seen) OVER (PARTITION BY stock ORDER BY last_seen) AS resumed_at
FROM arrivals
QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > alarm_at
