-- What the newest entries of the labelled update log hold, whichever delivery wrote them.
SELECT 'Sum' AS label, month_name, sum(amount)::BIGINT AS current_value
FROM valid_purchases GROUP BY month_name
UNION ALL
SELECT 'Minimum', month_name, min(amount) FROM valid_purchases GROUP BY month_name
