SELECT 'add' AS reducer, key_id, batch_no, total AS folded FROM groups_of_ten
UNION ALL
SELECT 'max', key_id, batch_no, largest FROM groups_of_ten
