WITH products AS (
    SELECT month_name, category, product, count(*) AS n, sum(amount)::BIGINT AS total
    FROM purchases
    WHERE month_name IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL
        AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT month_name, category, row_number() OVER (shelf ORDER BY total DESC, product)::INT AS pos,
    product, n, total, total / nullif(sum(total) OVER shelf, 0) AS share
FROM products WINDOW shelf AS (PARTITION BY month_name, category)
QUALIFY pos <= 5
