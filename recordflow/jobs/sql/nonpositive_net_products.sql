-- Product ids whose net sold quantity is zero or negative.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM order_detail_lines
), fields AS (
  SELECT file_name, byte_offset, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lines
), typed AS (
  SELECT file_name, byte_offset, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS pid,
         f[9] AS amount
  FROM fields
), checked AS (
  SELECT *, CASE WHEN n < 9 THEN 'too_few_fields'
                 WHEN qty IS NULL THEN 'bad_quantity'
                 WHEN pid IS NULL THEN 'bad_product_id'
                 WHEN NOT coalesce(regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                   THEN 'bad_line_total' END AS reason
  FROM typed
), sales AS (
  SELECT file_name, byte_offset, qty AS order_qty, pid AS product_id,
         CAST(amount AS DOUBLE) AS line_total, CAST(amount AS DECIMAL(38, 12)) AS line_amount
  FROM checked WHERE reason IS NULL
)
SELECT product_id, SUM(CAST(order_qty AS BIGINT)) AS total_qty, CAST(SUM(line_amount) AS DOUBLE) AS total_amount FROM sales GROUP BY product_id HAVING SUM(CAST(order_qty AS BIGINT)) <= 0
