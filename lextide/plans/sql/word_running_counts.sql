-- Running word counts: a word with n occurrences gives counts 1..n.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM l),
t AS (SELECT word, count(*) AS n FROM w GROUP BY word),
r AS (SELECT word, CAST(unnest(range(1, n + 1)) AS BIGINT) AS frequency FROM t)
SELECT word, frequency, '(' || word || ',' || frequency || ')' AS record FROM r
