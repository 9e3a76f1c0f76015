-- Share of tokens per subset found in the word-cluster lexicon.
SELECT subset, CAST(count(*) AS BIGINT) AS tokens, CAST(count(c.token) AS BIGINT) AS covered,
       count(c.token) / count(*) AS share
FROM tagged_tokens t LEFT JOIN word_clusters c ON t.token = c.token GROUP BY subset
