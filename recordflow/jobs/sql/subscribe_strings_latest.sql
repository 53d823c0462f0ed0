-- Messages of the string topic that arrived after the log's first read: at or after the end
-- of each partition.
WITH ends AS (
  SELECT "partition", MAX("offset") + 1 AS start FROM message_log
  WHERE topic = 'TestTopic' GROUP BY ALL)
SELECT topic, m."partition", "offset", CAST(key AS VARCHAR) AS key, decode(value) AS value
FROM message_log_later m LEFT JOIN ends USING ("partition")
WHERE topic = 'TestTopic' AND "offset" >= COALESCE(start, 0)
