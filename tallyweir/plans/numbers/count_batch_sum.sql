SELECT key_id, batch_no, last_seq, total FROM groups_of_ten
