-- Offsets of the lines that hold a word, per word and file.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM text_lines
), words AS (
  SELECT DISTINCT file_name, byte_offset, unnest(string_split(line, ' ')) AS word FROM lines
)
SELECT word, file_name, list(byte_offset ORDER BY byte_offset) AS line_offsets
FROM words WHERE word <> '' GROUP BY word, file_name
