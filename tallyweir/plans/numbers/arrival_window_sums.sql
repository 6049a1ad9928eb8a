WITH placed AS (SELECT *, floor(epoch(arrived_at) / 2) * 2 AS second FROM valid_timed_numbers)
SELECT to_timestamp(second) AS window_start, to_timestamp(second + 2) AS window_end,
    count(*) AS n, sum(value)::BIGINT AS total, max(arrived_at) AS last_arrival
FROM placed GROUP BY ALL
