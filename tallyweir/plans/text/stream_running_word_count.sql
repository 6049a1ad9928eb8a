SELECT * FROM running_word_count
