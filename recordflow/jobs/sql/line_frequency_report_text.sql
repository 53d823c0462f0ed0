-- Line frequencies as 'line<TAB>count' report lines, numbered in line byte order.
WITH freq AS (
  SELECT line, COUNT(*) AS n
  FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
  GROUP BY line
)
SELECT line, line || chr(9) || CAST(n AS VARCHAR) AS report_line,
       CAST(row_number() OVER (ORDER BY encode(line)) - 1 AS BIGINT) AS position
FROM freq
