-- Sentence validation: first failing rule, and the smallest earlier identical sentence.
WITH s AS (
  SELECT sent_id, arg_min(subset, tok_no) AS subset, CAST(count(*) AS BIGINT) AS tokens,
         bool_or(label IS NULL OR label NOT IN ('PERSON', 'ORGANIZATION', 'LOCATION', 'O')) AS bad,
         min(tok_no) AS lo, max(tok_no) AS hi, count(DISTINCT tok_no) AS nd,
         count(DISTINCT subset) AS ns, bool_or(token = '') AS empty,
         list(token ORDER BY tok_no) AS words
  FROM tagged_tokens GROUP BY sent_id),
c AS (
  SELECT *, CASE WHEN bad THEN 'bad_label'
                 WHEN NOT (lo = 0 AND hi = tokens - 1 AND nd = tokens) THEN 'gap'
                 WHEN ns > 1 THEN 'mixed_subset'
                 WHEN empty THEN 'empty_token' END AS reason,
         min(sent_id) OVER (PARTITION BY words) AS first_id
  FROM s)
SELECT sent_id, subset, tokens, reason, reason IS NULL AS valid,
       CASE WHEN first_id < sent_id THEN first_id END AS duplicate_of
FROM c
