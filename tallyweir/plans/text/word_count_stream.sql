SELECT word, count(*) AS n FROM word_occurrences GROUP BY word
