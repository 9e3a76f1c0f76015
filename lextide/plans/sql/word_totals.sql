-- Total occurrences of each word over distinct lines, with its (word,n) record.
WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM l),
t AS (SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM w GROUP BY word)
SELECT word, frequency, '(' || word || ',' || frequency || ')' AS record FROM t
