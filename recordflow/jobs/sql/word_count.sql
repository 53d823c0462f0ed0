-- Occurrences of each space-separated word.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM text_lines
), words AS (
  SELECT file_name, unnest(CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
)
SELECT word, COUNT(*) AS count FROM words GROUP BY word
