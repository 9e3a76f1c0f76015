-- One label per surface: trusted labels only, Unicode white space trimmed, earliest entry wins.
WITH c AS (
  SELECT entry_id, label,
         regexp_replace(surface,
           '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS surface
  FROM gazetteer WHERE label IN ('PERSON', 'ORGANIZATION', 'LOCATION'))
SELECT surface, arg_min(label, entry_id) AS label, min(entry_id) AS entry_id
FROM c WHERE surface <> '' GROUP BY surface
