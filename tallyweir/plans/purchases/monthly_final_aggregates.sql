SELECT month_name, count(*) AS n_rows, count(amount) AS n_amounts,
    sum(amount)::BIGINT AS total, avg(amount) AS average,
    min(amount) AS min_amount,
    first(seq ORDER BY amount, seq) FILTER (amount IS NOT NULL) AS min_seq,
    first(product ORDER BY amount, seq) FILTER (amount IS NOT NULL) AS min_product,
    max(amount) AS max_amount,
    first(seq ORDER BY amount DESC, seq) FILTER (amount IS NOT NULL) AS max_seq,
    first(product ORDER BY amount DESC, seq) FILTER (amount IS NOT NULL) AS max_product
FROM purchases GROUP BY month_name
