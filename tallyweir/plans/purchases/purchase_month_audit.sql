SELECT seq, purchase_date, month_name, monthname(purchase_date) AS expected_month, amount,
    month_name <> expected_month AS month_mismatch,
    purchase_date > (arrived_at AT TIME ZONE 'UTC')::DATE AS future_date
FROM valid_purchases WHERE month_mismatch OR future_date
