-- Messages at or after the newest position each consumer saved, per partition of its topics.
WITH saved AS (
  SELECT consumer, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_positions GROUP BY ALL),
wanted AS (
  SELECT c.consumer, p.topic, p."partition", COALESCE(s.committed_offset, 0) AS committed_offset
  FROM (SELECT DISTINCT consumer, topic FROM saved) c
  JOIN (SELECT DISTINCT topic, "partition" FROM message_log) p USING (topic)
  LEFT JOIN saved s ON s.consumer = c.consumer AND s.topic = p.topic
                   AND s."partition" = p."partition")
SELECT w.consumer, w.topic, w."partition", w.committed_offset, MAX(m."offset") + 1 AS end_offset,
       COUNT(*) FILTER (WHERE m."offset" >= w.committed_offset) AS lag
FROM wanted w JOIN message_log m ON m.topic = w.topic AND m."partition" = w."partition"
GROUP BY ALL
