-- Count, offset range, 'latest' start and time range per topic partition.
SELECT topic, "partition", COUNT(*) AS n_messages, MIN("offset") AS min_offset,
       MAX("offset") AS max_offset, MAX("offset") + 1 AS end_offset,
       MIN("timestamp") AT TIME ZONE 'UTC' AS min_ts, MAX("timestamp") AT TIME ZONE 'UTC' AS max_ts
FROM message_log
GROUP BY topic, "partition"
