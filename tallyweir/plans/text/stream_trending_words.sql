WITH counts AS (
    SELECT floor(epoch(arrived_at) / 600) * 600 AS second, word, count(*) AS n
    FROM word_occurrences GROUP BY ALL
), gains AS (
    SELECT now.*, coalesce(earlier.n, 0) AS prev_n, now.n - prev_n AS gain
    FROM counts AS now
    LEFT JOIN counts AS earlier ON earlier.word = now.word AND earlier.second + 600 = now.second
)
SELECT to_timestamp(second) AS window_start,
    row_number() OVER (PARTITION BY second ORDER BY gain DESC, word)::INT AS pos,
    word, n, prev_n, gain
FROM gains WHERE gain > 0
QUALIFY pos <= 10
