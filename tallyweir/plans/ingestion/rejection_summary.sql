WITH lines AS (
    SELECT 'trade_lines' AS feed, seq, status FROM checked_trade_lines
    UNION ALL SELECT 'purchase_lines', seq, status FROM checked_purchase_lines
    UNION ALL SELECT feed, seq, status FROM checked_staff_lines
    UNION ALL SELECT feed, seq, status FROM checked_simple_lines
)
SELECT feed, status, count(*) AS n_lines, min(seq) AS first_seq,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM lines GROUP BY feed, status
QUALIFY status <> 'ok'
