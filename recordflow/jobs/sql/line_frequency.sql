-- Occurrences of each distinct whole line.
SELECT line, COUNT(*) AS count
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
GROUP BY line
