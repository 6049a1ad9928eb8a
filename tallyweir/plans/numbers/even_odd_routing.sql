WITH numbers AS (
    SELECT try_cast(line AS INT) AS number
    FROM number_lines WHERE regexp_full_match(line, '[+-]?[0-9]+')
)
SELECT if(number % 2 = 0, 'even', 'odd') AS label, number FROM numbers WHERE number IS NOT NULL
