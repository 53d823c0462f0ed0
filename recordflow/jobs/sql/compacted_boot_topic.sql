-- The message with the largest offset per partition and key, unless it deletes the key.
SELECT "partition", key, value, "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM message_log
WHERE topic = 'boot.t' AND key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
    AND value IS NOT NULL
