-- Per-file line statistics over distinct lines, plus repeated stored rows.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
s AS (
  SELECT path, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS empty_lines,
         CAST(count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t\r]+')) AS BIGINT) AS blank_lines,
         CAST(count(*) FILTER (WHERE suffix(line, chr(13))) AS BIGINT) AS crlf_lines,
         CAST(max(length(line)) AS INT) AS max_chars,
         CAST(sum(len(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS BIGINT) AS words
  FROM l GROUP BY path),
r AS (SELECT path, count(*) AS n FROM text_lines GROUP BY path)
SELECT s.path, lines, empty_lines, blank_lines, crlf_lines, max_chars, words,
       CAST(r.n - s.lines AS BIGINT) AS repeated_rows
FROM s JOIN r USING (path)
