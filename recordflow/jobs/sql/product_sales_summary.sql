-- Sales summary: positive net quantity per product id with the smallest catalog entry.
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
), totals AS (
  SELECT pid AS product_id, SUM(CAST(qty AS BIGINT)) AS total_qty,
         CAST(SUM(CAST(amount AS DECIMAL(38, 12))) AS DOUBLE) AS total_amount
  FROM typed
  WHERE n >= 9 AND qty IS NOT NULL AND pid IS NOT NULL
    AND regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  GROUP BY pid
), plines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM product_lines
), pfields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM plines
), products AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS product_id,
         f[2] AS product_name, f[3] AS product_number, len(f) AS n
  FROM pfields
), catalog AS (
  SELECT product_id, COUNT(*) AS n_products,
         arg_min(product_name, (encode(product_name), encode(product_number))) AS product_name,
         arg_min(product_number, (encode(product_name), encode(product_number))) AS product_number
  FROM products WHERE n >= 3 AND product_id IS NOT NULL
  GROUP BY product_id
)
SELECT t.product_id, c.product_name, c.product_number,
       CAST(COALESCE(c.n_products, 0) AS INTEGER) AS n_products, t.total_qty, t.total_amount
FROM totals t LEFT JOIN catalog c USING (product_id)
WHERE t.total_qty > 0
