-- The sender's log line per published text line.
SELECT 'sending payload=''' || line || ''' to topic=''TestTopic''' AS log_line
FROM (SELECT DISTINCT file_name, byte_offset, line FROM text_lines)
