-- Every logged message, to be published again to the topic of its own row.
SELECT key, value, topic FROM message_log
