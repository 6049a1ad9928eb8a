WITH everything AS (
    SELECT purchase_date, category, amount, false AS from_feed FROM purchases
    WHERE purchase_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT purchase_date, category, amount, true FROM valid_purchases
)
SELECT purchase_date, category, count(*) AS n, sum(amount)::BIGINT AS total,
    count(*) FILTER (from_feed) AS n_from_feed
FROM everything GROUP BY ALL
