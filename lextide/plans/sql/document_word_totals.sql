-- Word totals over every document's whole text.
WITH w AS (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word FROM documents)
SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM w GROUP BY word
