-- DuckDB lower-cases the dotted capital I to a bare i; Unicode's full rule adds a combining dot.
WITH split AS (
    SELECT *, regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS words
    FROM text_lines
)
SELECT seq, arrived_at, channel, generate_subscripts(words, 1)::INT AS pos, unnest(words) AS word
FROM split
