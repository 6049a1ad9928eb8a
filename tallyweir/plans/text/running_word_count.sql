SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS running_count
FROM word_occurrences
