-- Lower-case ASCII words of each distinct line with 0-based positions.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT path, line_no, regexp_extract_all(line, '[A-Za-z0-9_]+') AS a FROM l)
SELECT path, line_no, CAST(generate_subscripts(a, 1) - 1 AS INT) AS pos, lower(unnest(a)) AS word FROM w
