-- Maximal runs of adjacent tokens sharing a name label, as spans.
WITH t AS (
  SELECT *, label IN ('PERSON', 'ORGANIZATION', 'LOCATION') AS is_name,
         lag(CASE WHEN label IN ('PERSON', 'ORGANIZATION', 'LOCATION') THEN label END)
           OVER (PARTITION BY sent_id ORDER BY tok_no) AS prev
  FROM tagged_tokens),
r AS (
  SELECT *, sum(CASE WHEN is_name AND (prev IS NULL OR prev <> label) THEN 1 ELSE 0 END)
              OVER (PARTITION BY sent_id ORDER BY tok_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM t)
SELECT sent_id, arg_min(subset, tok_no) AS subset, CAST(min(tok_no) AS INT) AS begin_tok,
       CAST(max(tok_no) + 1 AS INT) AS end_tok, any_value(label) AS label,
       string_agg(token, ' ' ORDER BY tok_no) AS surface
FROM r WHERE is_name GROUP BY sent_id, run
