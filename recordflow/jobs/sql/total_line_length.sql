-- Sum of line lengths in UTF-16 code units (characters above U+FFFF count 2).
SELECT CAST(COALESCE(SUM(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g'))), 0) AS BIGINT) AS total_length
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
