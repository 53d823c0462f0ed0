-- Messages repeating the key and value of the previous offset of their partition.
WITH m AS (
  SELECT topic, "partition", "offset", key, value,
         LAG("offset") OVER w AS prev_offset, LAG(key) OVER w AS prev_key,
         LAG(value) OVER w AS prev_value
  FROM message_log
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", prev_offset
FROM m
WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM prev_key
  AND value IS NOT DISTINCT FROM prev_value
