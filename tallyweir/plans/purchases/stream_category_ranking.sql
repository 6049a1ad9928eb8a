SELECT category, month_name, sum(amount)::BIGINT AS total,
    row_number() OVER (PARTITION BY category ORDER BY sum(amount), month_name) AS pos
FROM valid_purchases GROUP BY category, month_name
