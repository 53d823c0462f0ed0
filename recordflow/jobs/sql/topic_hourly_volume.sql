-- Messages and payload bytes per topic and hour of their timestamp (UTC).
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       COUNT(*) AS n_messages, CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS n_bytes
FROM message_log
GROUP BY topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC')
