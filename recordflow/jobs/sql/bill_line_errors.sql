-- Bill lines holding a malformed charge token, with the first such token.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM bill_lines
), tok AS (
  SELECT file_name, byte_offset, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines
), charges AS (
  SELECT file_name, byte_offset, line, i, t[i + 1] AS token
  FROM (SELECT file_name, byte_offset, line, t, unnest(range(len(t))) AS i FROM tok)
  WHERE i % 7 >= 3
)
SELECT file_name, byte_offset, line, arg_min(token, i) AS bad_token
FROM charges
WHERE NOT coalesce(regexp_full_match(token, '[+-]?[0-9]+')
                   AND TRY_CAST(token AS INTEGER) IS NOT NULL, false)
GROUP BY file_name, byte_offset, line
