WITH months AS (
    SELECT category, date_trunc('month', purchase_date)::DATE AS month_start,
        sum(amount)::BIGINT AS total
    FROM purchases WHERE purchase_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
    sum(now.total) OVER (
        PARTITION BY now.category, year(now.month_start) ORDER BY now.month_start
    )::BIGINT AS year_to_date,
    (now.total - last_month.total) / nullif(last_month.total, 0) * 100 AS month_change_pct,
    (now.total - last_year.total) / nullif(last_year.total, 0) * 100 AS year_change_pct
FROM months AS now
LEFT JOIN months AS last_month ON last_month.category = now.category
    AND last_month.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN months AS last_year ON last_year.category = now.category
    AND last_year.month_start + INTERVAL 1 YEAR = now.month_start
