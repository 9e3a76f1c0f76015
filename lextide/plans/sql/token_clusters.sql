-- Each labelled token with its word-cluster number, or null.
SELECT t.sent_id, t.tok_no, t.token, c.cluster
FROM tagged_tokens t LEFT JOIN word_clusters c ON t.token = c.token
