WITH placed AS (SELECT *, floor(epoch(arrived_at)) - unnest([0, 1]) AS second FROM valid_purchases)
SELECT month_name, to_timestamp(second) AS window_start, to_timestamp(second + 2) AS window_end,
    count(*) AS n, sum(amount)::BIGINT AS total, avg(amount) AS average
FROM placed GROUP BY ALL
