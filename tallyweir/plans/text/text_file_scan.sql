SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY seq) AS line_no,
    regexp_replace(coalesce(line, ''), '[\r\n]', ' ', 'g') AS line
FROM text_lines
