-- Messages stamped earlier than some earlier offset of their partition.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp",
         MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM message_log
)
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM m
WHERE "timestamp" < prior_max
