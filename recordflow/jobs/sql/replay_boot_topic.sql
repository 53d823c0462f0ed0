-- The listener's topic, raw, from the earliest offset.
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       "timestampType"
FROM message_log
WHERE topic = 'boot.t'
