-- Line values found in two or more files.
SELECT line, COUNT(DISTINCT file_name) AS n_files, COUNT(*) AS n_lines
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
GROUP BY line
HAVING COUNT(DISTINCT file_name) >= 2
