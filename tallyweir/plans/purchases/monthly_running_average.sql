SELECT seq, month_name, count(*) OVER w AS n, (sum(amount) OVER w)::BIGINT AS total,
    total / n AS average
FROM valid_purchases WINDOW w AS (PARTITION BY month_name ORDER BY seq)
