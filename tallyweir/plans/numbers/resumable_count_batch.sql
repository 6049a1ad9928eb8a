SELECT key_id, batch_no, first_seq, last_seq, total FROM groups_of_ten
