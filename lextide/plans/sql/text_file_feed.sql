WITH l AS (SELECT DISTINCT path, line_no, regexp_replace(line, '\r\z', '') AS line FROM text_lines),
marked AS (
  SELECT *, NOT regexp_matches(line, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') AS blank
  FROM l),
grouped AS (SELECT *, count(*) FILTER (WHERE blank) OVER (PARTITION BY path ORDER BY line_no) AS part FROM marked),
found AS (
  SELECT path, part, min(line_no) AS first_line, string_agg(line, chr(10) ORDER BY line_no) AS text
  FROM grouped WHERE NOT blank GROUP BY path, part)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY first_line) - 1 AS message_no, first_line, text FROM found
