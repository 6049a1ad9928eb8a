SELECT key_id, batch_no, members, total FROM groups_of_ten
