SELECT month_name, sum(amount)::BIGINT AS total
FROM checked_purchase_lines WHERE n_fields = 5 AND amount IS NOT NULL AND category = 'Category5'
GROUP BY month_name
