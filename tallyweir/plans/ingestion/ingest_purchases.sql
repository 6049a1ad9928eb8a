SELECT every.seq, every.status, valid.* EXCLUDE (seq, arrived_at)
FROM checked_purchase_lines AS every LEFT JOIN valid_purchases AS valid USING (seq)
