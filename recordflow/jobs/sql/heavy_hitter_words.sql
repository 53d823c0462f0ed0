-- Words making up at least one in a thousand word occurrences, with their counts.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM text_lines
), words AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
), counts AS (
  SELECT word, COUNT(*) AS est_count FROM words GROUP BY word
)
SELECT word, est_count FROM counts
WHERE est_count >= 0.001 * (SELECT SUM(est_count) FROM counts)
