-- Valid catalog rows (record_type 0) and valid sales (record_type 1) in one table.
WITH plines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM product_lines
), pfields AS (
  SELECT file_name, byte_offset, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM plines
), pchecked AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS product_id,
         f[2] AS product_name, f[3] AS product_number,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL, false)
                THEN 'bad_product_id' END AS reason
  FROM pfields
), products AS (
  SELECT file_name, byte_offset, product_id, product_name, product_number FROM pchecked WHERE reason IS NULL
)
, lines AS (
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
SELECT file_name, byte_offset, 0 AS record_type, product_id, product_name, product_number, CAST(NULL AS INTEGER) AS order_qty, CAST(NULL AS DOUBLE) AS line_total FROM products UNION ALL SELECT file_name, byte_offset, 1, product_id, NULL, NULL, order_qty, line_total FROM sales
