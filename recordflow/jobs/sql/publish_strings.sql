-- One keyless message per text line (copies counted once) on the string topic.
SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value, 'TestTopic' AS topic
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
