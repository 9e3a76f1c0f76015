-- Distinct lines with one trailing carriage return removed.
SELECT path, line_no,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM (SELECT DISTINCT path, line_no, line FROM text_lines)
