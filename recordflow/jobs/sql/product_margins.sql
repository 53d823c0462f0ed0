-- Revenue per product less its net quantity at the last usable standard cost.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM order_detail_lines
), fields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lines
), totals AS (
  SELECT CAST(f[5] AS INTEGER) AS product_id, SUM(CAST(f[4] AS BIGINT)) AS total_qty,
         SUM(CAST(f[9] AS DECIMAL(38, 12))) AS amount
  FROM fields
  WHERE len(f) >= 9 AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  GROUP BY ALL
), catalog AS (
  SELECT file_name, byte_offset,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM product_lines
), costs AS (
  SELECT CAST(f[1] AS INTEGER) AS product_id,
         CAST(arg_max(f[5], (file_name, byte_offset)) AS DECIMAL(18, 6)) AS unit_cost
  FROM catalog
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
  GROUP BY ALL
)
SELECT product_id, total_qty, CAST(amount AS DOUBLE) AS total_amount,
       CAST(unit_cost AS DOUBLE) AS unit_cost,
       CAST(amount - CAST(total_qty AS DECIMAL(18, 0)) * unit_cost AS DOUBLE) AS margin
FROM totals LEFT JOIN costs USING (product_id)
