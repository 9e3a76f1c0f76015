WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines),
w AS (SELECT regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+') AS w FROM l),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
pairs AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS a FROM p GROUP BY ALL),
sums AS (
  SELECT *, sum(a) OVER (PARTITION BY first_word)::DOUBLE AS x, sum(a) OVER (PARTITION BY second_word)::DOUBLE AS y,
         sum(a) OVER ()::DOUBLE AS n
  FROM pairs),
cells AS (
  SELECT first_word, second_word, a AS occurrences, x * y / n AS expected,
         [[a, x * y / n], [x - a, x * (n - y) / n], [y - a, (n - x) * y / n], [n - x - y + a, (n - x) * (n - y) / n]] AS cells
  FROM sums)
SELECT first_word, second_word, occurrences,
       2 * list_sum([CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END FOR c IN cells]) AS score
FROM cells
WHERE occurrences >= 2 AND occurrences > expected AND score >= 10.83
