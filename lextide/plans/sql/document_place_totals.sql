-- Place totals over document lines with the fixed document dictionary.
-- Lines are cut into maximal runs of name characters and single other
-- characters; a surface matches whole pieces (one piece, or three for a
-- two-word name), and at each start the longest surface wins.
WITH g(surface, label) AS (VALUES
  ('Stteen Erachtz', 'LOCATION'), ('Stteen', 'LOCATION'), ('Anon', 'LOCATION'), ('Thon', 'LOCATION'),
  ('Eren', 'LOCATION'), ('Eron', 'LOCATION'), ('Reoi', 'LOCATION'), ('Orre', 'LOCATION'),
  ('Thea', 'PERSON'), ('Thor', 'PERSON'), ('Erin', 'PERSON'),
  ('Apache', 'ORGANIZATION'), ('MIT', 'ORGANIZATION'), ('GNU', 'ORGANIZATION')),
lines AS (
  SELECT doc_id, generate_subscripts(a, 1) AS line_no, unnest(a) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS a FROM documents WHERE text IS NOT NULL)),
pieces AS (
  SELECT doc_id, line_no, generate_subscripts(p, 1) AS i, unnest(p) AS piece
  FROM (SELECT doc_id, line_no, regexp_extract_all(line, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]') AS p FROM lines)),
grams AS (
  SELECT doc_id, line_no, i,
         [piece, piece || lead(piece, 1) OVER w || lead(piece, 2) OVER w] AS candidates
  FROM pieces WINDOW w AS (PARTITION BY doc_id, line_no ORDER BY i)),
found AS (
  SELECT doc_id, line_no, i, surface, label FROM (
    SELECT doc_id, line_no, i, unnest(candidates) AS surface FROM grams) JOIN g USING (surface)
  QUALIFY row_number() OVER (PARTITION BY doc_id, line_no, i ORDER BY length(surface) DESC) = 1),
t AS (SELECT surface AS place, CAST(count(*) AS BIGINT) AS frequency FROM found
      WHERE label = 'LOCATION' GROUP BY surface)
SELECT place, frequency, '(' || place || ',' || frequency || ')' AS record FROM t
