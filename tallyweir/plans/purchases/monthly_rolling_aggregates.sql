WITH so_far AS (
    SELECT *, count(*) OVER w AS n, (sum(amount) OVER w)::BIGINT AS total,
        min(seq) OVER w AS first_seq, min(amount) OVER w AS min_amount,
        max(amount) OVER w AS max_amount
    FROM valid_purchases WINDOW w AS (PARTITION BY month_name ORDER BY seq)
)
SELECT seq, month_name, n, total, first_seq,
    min_amount, first(seq) OVER low AS min_seq, first(product) OVER low AS min_product,
    max_amount, first(seq) OVER high AS max_seq, first(product) OVER high AS max_product
FROM so_far
WINDOW low AS (PARTITION BY month_name, min_amount ORDER BY seq),
    high AS (PARTITION BY month_name, max_amount ORDER BY seq)
