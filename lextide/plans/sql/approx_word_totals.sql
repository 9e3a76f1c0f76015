-- Words with at least 0.1 % of all word occurrences, with exact totals.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM l),
t AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, CAST(n AS DOUBLE) AS frequency FROM t WHERE n >= 0.001 * (SELECT sum(n) FROM t)
