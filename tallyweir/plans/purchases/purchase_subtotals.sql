SELECT ['month_category', 'month', 'category', 'all'][grouping(month_name, category) + 1] AS grain,
    month_name, category, count(*) AS n, sum(amount)::BIGINT AS total, avg(amount) AS average
FROM purchases WHERE amount IS NOT NULL
GROUP BY CUBE (month_name, category) HAVING count(*) > 0
