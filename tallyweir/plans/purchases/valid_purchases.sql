SELECT * EXCLUDE (n_fields, status) FROM checked_purchase_lines WHERE status = 'ok'
