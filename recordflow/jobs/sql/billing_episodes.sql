-- Bills of a customer with at most 7 days from one to the next, as one episode.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM bill_lines
), tok AS (
  SELECT file_name, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines
), bad AS (
  SELECT DISTINCT file_name, byte_offset
  FROM (SELECT file_name, byte_offset, t, unnest(range(len(t))) AS i FROM tok)
  WHERE i % 7 >= 3
    AND NOT coalesce(regexp_full_match(t[i + 1], '[+-]?[0-9]+')
                     AND TRY_CAST(t[i + 1] AS INTEGER) IS NOT NULL, false)
), good AS (
  SELECT tok.* FROM tok ANTI JOIN bad USING (file_name, byte_offset) WHERE len(t) > 0
), bills AS (
  SELECT file_name, byte_offset, CAST(b AS INTEGER) AS bill_no,
         coalesce(t[b * 7 + 1], ' ') AS bill_date,
         coalesce(t[b * 7 + 2], ' ') AS cust_name,
         coalesce(t[b * 7 + 3], ' ') AS room_no,
         coalesce(TRY_CAST(t[b * 7 + 4] AS INTEGER), 0) AS doctor_bill,
         coalesce(TRY_CAST(t[b * 7 + 5] AS INTEGER), 0) AS medicine_bill,
         coalesce(TRY_CAST(t[b * 7 + 6] AS INTEGER), 0) AS room_bill,
         coalesce(TRY_CAST(t[b * 7 + 7] AS INTEGER), 0) AS other_allowances
  FROM (SELECT *, unnest(range(CAST(ceil(len(t) / 7) AS BIGINT))) AS b FROM good)
), totals AS (
  SELECT *, CAST(doctor_bill AS BIGINT) + medicine_bill + room_bill + other_allowances AS bill_total
  FROM bills
), dated AS (
  SELECT cust_name, TRY_CAST(bill_date AS DATE) AS day, COUNT(*) AS n, SUM(bill_total) AS total
  FROM totals
  WHERE cust_name <> ' ' AND regexp_full_match(bill_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(bill_date AS DATE) IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY cust_name ORDER BY day) > 7, true) AS begins
  FROM dated
), numbered AS (
  SELECT *, SUM(CAST(begins AS INTEGER)) OVER (
    PARTITION BY cust_name ORDER BY day ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT cust_name, MIN(day) AS first_date, MAX(day) AS last_date, SUM(n) AS n_bills,
       SUM(total) AS total_bill
FROM numbered GROUP BY cust_name, episode
