-- The billing report: one 'name room<TAB>total' line per customer and room, numbered in key byte order.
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
)
, report AS (
  SELECT cust_name || ' ' || room_no AS key_text,
         cust_name || ' ' || room_no || chr(9) || CAST(SUM(bill_total) AS VARCHAR) AS report_line
  FROM totals GROUP BY cust_name, room_no
)
SELECT report_line, CAST(row_number() OVER (ORDER BY encode(key_text)) - 1 AS BIGINT) AS position
FROM report
