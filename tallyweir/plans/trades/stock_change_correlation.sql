WITH closes AS (
    SELECT stock, epoch(minute_start) AS second, last(price ORDER BY ts, seq) AS price
    FROM plausible_trades GROUP BY ALL
), changes AS (
    SELECT now.stock, now.second, (now.price - earlier.price) / earlier.price AS change
    FROM closes AS now
    JOIN closes AS earlier ON now.stock = earlier.stock AND now.second = earlier.second + 60
), leaders AS (
    SELECT stock FROM plausible_trades GROUP BY stock ORDER BY count(*) DESC, stock LIMIT 10
)
SELECT one.stock AS leader, other.stock, count(*) AS n_minutes,
    CASE WHEN count(DISTINCT one.change) > 1 AND count(DISTINCT other.change) > 1
        THEN corr(one.change, other.change) END AS correlation
FROM changes AS one JOIN changes AS other ON one.second = other.second AND one.stock <> other.stock
WHERE one.stock IN (SELECT stock FROM leaders)
GROUP BY ALL HAVING count(*) >= 30
