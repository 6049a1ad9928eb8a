SELECT seq, struct_pack(purchase_date, month_name, category, product, profit := amount) AS purchase,
    1 AS weight
FROM purchases WHERE category = 'Category5'
