WITH spaced AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w) AS pause
    FROM valid_purchases WINDOW w AS (PARTITION BY month_name ORDER BY arrived_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1_000_000) OVER w AS session_no
    FROM spaced WINDOW w AS (PARTITION BY month_name ORDER BY arrived_at, seq)
)
SELECT month_name, min(arrived_at) AS session_start,
    max(arrived_at) + INTERVAL 1 SECOND AS session_end,
    count(*) AS n, sum(amount)::BIGINT AS total, avg(amount) AS average
FROM numbered GROUP BY month_name, session_no
