-- Messages between two saved positions, counted for each time a consumer went over them.
WITH saves AS (
  SELECT DISTINCT * FROM consumer_positions
), steps AS (
  SELECT consumer, topic, partition, committed_offset AS high,
         lag(committed_offset) OVER (PARTITION BY consumer, topic, partition
                                     ORDER BY committed_at, committed_offset) AS low
  FROM saves
)
SELECT consumer, topic, partition, "offset", COUNT(*) AS times
FROM steps JOIN message_log m USING (topic, partition)
WHERE m."offset" < high AND (low IS NULL OR m."offset" >= low)
GROUP BY ALL HAVING COUNT(*) >= 2
