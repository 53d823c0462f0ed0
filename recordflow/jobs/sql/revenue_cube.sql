-- Orders, quantity and revenue by every subset of month, product color and offer.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM order_detail_lines
), fields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lines
), sales AS (
  SELECT f[11][:7] AS month, CAST(f[5] AS INTEGER) AS product_id, f[6] AS offer,
         nullif(f[1], '') AS order_id, CAST(f[4] AS BIGINT) AS qty,
         CAST(f[9] AS DECIMAL(38, 12)) AS amount
  FROM fields
  WHERE len(f) >= 9 AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f[11][:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(f[11][:10] AS DATE) IS NOT NULL
), catalog AS (
  SELECT file_name, byte_offset,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM product_lines
), colors AS (
  SELECT CAST(f[1] AS INTEGER) AS product_id,
         arg_max(coalesce(f[4], ''), (file_name, byte_offset)) AS color
  FROM catalog
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  GROUP BY ALL
), colored AS (
  SELECT sales.*, coalesce(color, '') AS color FROM sales LEFT JOIN colors USING (product_id)
)
SELECT month, color, offer, COUNT(DISTINCT order_id) AS n_orders, SUM(qty) AS total_qty,
       CAST(SUM(amount) AS DOUBLE) AS total_amount
FROM colored GROUP BY CUBE (month, color, offer)
