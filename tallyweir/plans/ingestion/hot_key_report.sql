WITH keys AS (
    SELECT 'trade_lines' AS feed, stock AS key FROM valid_trades
    UNION ALL SELECT 'purchase_lines', month_name FROM valid_purchases
    UNION ALL SELECT 'employee_lines', department_id FROM valid_employees
    UNION ALL SELECT 'person_lines', person_id::VARCHAR FROM valid_persons
    UNION ALL SELECT 'location_lines', person_id::VARCHAR FROM valid_locations
    UNION ALL SELECT 'keyed_number_lines', key_id::VARCHAR FROM valid_keyed_numbers
    UNION ALL SELECT 'text_lines', channel FROM text_lines
    UNION ALL SELECT feed, employee_id FROM checked_staff_lines
        WHERE feed = 'resignation_lines' AND status = 'ok'
)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, key))::INT AS pos, key,
    count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM keys GROUP BY feed, key
QUALIFY pos <= 10
