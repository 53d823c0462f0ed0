-- Net quantity and exact revenue per product id over valid order detail lines.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM order_detail_lines
), fields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lines
), typed AS (
  SELECT len(f) AS n,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS pid,
         f[9] AS amount
  FROM fields
)
SELECT pid AS product_id,
       SUM(CAST(qty AS BIGINT)) AS total_qty,
       CAST(SUM(CAST(amount AS DECIMAL(38, 12))) AS DOUBLE) AS total_amount
FROM typed
WHERE n >= 9 AND qty IS NOT NULL AND pid IS NOT NULL
  AND regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY pid
