WITH RECURSIVE alerts AS (
    SELECT stock, window_start, change_pct > 0 AS up, count(*) OVER (PARTITION BY stock) AS n_alerts
    FROM five_minute_moves WHERE abs(change_pct) > 5
), links AS (
    SELECT one.stock, one.n_alerts, other.stock AS partner
    FROM alerts AS one JOIN alerts AS other USING (window_start, up)
    WHERE one.stock <> other.stock
    GROUP BY one.stock, one.n_alerts, other.stock, other.n_alerts
    HAVING count(*) >= 3 AND 2 * count(*) >= one.n_alerts + other.n_alerts - count(*)
), reached AS (
    SELECT stock, partner FROM links
    UNION
    SELECT reached.stock, links.partner FROM reached JOIN links ON reached.partner = links.stock
), degrees AS (
    SELECT stock, n_alerts, count(*) AS n_links FROM links GROUP BY ALL
)
SELECT stock, n_alerts, n_links, min(partner) AS group_id, count(*) AS group_size
FROM degrees JOIN reached USING (stock) GROUP BY ALL
