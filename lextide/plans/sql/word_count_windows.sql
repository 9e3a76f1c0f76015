-- Full count windows of 20 occurrences per word.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM l),
t AS (SELECT word, count(*) AS n FROM w GROUP BY word HAVING count(*) >= 20)
SELECT word, CAST(unnest(range(1, n // 20 + 1)) AS BIGINT) AS window_no, CAST(20 AS BIGINT) AS frequency,
       '(' || word || ',20)' AS record
FROM t
