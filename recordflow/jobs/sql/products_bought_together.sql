-- Pairs of products in the same order, with their shares and lift.
WITH fields AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM order_detail_lines
), typed AS (
  SELECT f[1] AS order_id, len(f) AS n, f[9] AS amount,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS qty,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS pid
  FROM fields
), items AS (
  SELECT DISTINCT order_id, pid FROM typed
  WHERE n >= 9 AND qty > 0 AND pid IS NOT NULL AND order_id <> ''
    AND regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), sold AS (
  SELECT pid, CAST(COUNT(*) AS DOUBLE) AS orders FROM items GROUP BY pid
), pairs AS (
  SELECT a.pid AS a, b.pid AS b, COUNT(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.pid < b.pid GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, n AS n_orders, n / x.orders AS share_a,
       n / y.orders AS share_b,
       CAST(n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM items) / (x.orders * y.orders)
         AS lift
FROM pairs JOIN sold x ON x.pid = a JOIN sold y ON y.pid = b
