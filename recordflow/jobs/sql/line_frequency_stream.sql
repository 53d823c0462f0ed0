-- Running result after all lines are processed: equal to the batch result.
SELECT line, COUNT(*) AS count
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
GROUP BY line
