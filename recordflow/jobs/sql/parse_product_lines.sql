-- Valid catalog lines as typed products.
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
SELECT file_name, byte_offset, product_id, product_name, product_number FROM products
