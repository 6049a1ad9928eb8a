SELECT *, row_number() OVER (ORDER BY total, month_name) AS pos FROM category_profit_csv_insert
