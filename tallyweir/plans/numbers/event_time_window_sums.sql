WITH placed AS (
    SELECT *, epoch_ms(ts) // 2000 * 2 AS second, max(epoch_ms(ts)) OVER (ORDER BY seq) AS seen_ms
    FROM valid_timed_numbers
)
SELECT to_timestamp(second) AS window_start, to_timestamp(second + 2) AS window_end,
    count(*) AS n, sum(value)::BIGINT AS total
FROM placed WHERE seen_ms < (second + 2) * 1000 GROUP BY ALL
