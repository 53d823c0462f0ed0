-- Revenue per sale date and landing day, as known on that day and in the end.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM order_detail_lines
), fields AS (
  SELECT string_split(file_name, '/') AS path,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lines
), typed AS (
  SELECT CASE WHEN regexp_full_match(f[11][:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(f[11][:10] AS DATE) END AS sale_date,
         CASE WHEN regexp_full_match(path[-2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(path[-2] AS DATE) END AS landed_on,
         CAST(f[9] AS DECIMAL(38, 12)) AS amount
  FROM fields
  WHERE len(f) >= 9 AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), days AS (
  SELECT sale_date, landed_on, SUM(amount) AS amount FROM typed
  WHERE sale_date IS NOT NULL AND landed_on IS NOT NULL GROUP BY ALL
)
SELECT sale_date, landed_on, CAST(amount AS DOUBLE) AS amount,
       CAST(SUM(amount) OVER (PARTITION BY sale_date ORDER BY landed_on) AS DOUBLE) AS known_amount,
       CAST(SUM(amount) OVER (PARTITION BY sale_date) AS DOUBLE) AS final_amount
FROM days
