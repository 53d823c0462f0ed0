-- Lines and total UTF-16 length per file.
SELECT file_name, COUNT(*) AS n_lines,
       CAST(SUM(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS total_length
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
GROUP BY file_name
