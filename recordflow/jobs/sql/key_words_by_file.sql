-- The ten words of each file that are frequent in it and found in few others.
WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM text_lines
), words AS (
  SELECT file_name, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines
), counts AS (
  SELECT file_name, word, COUNT(*) AS count FROM words WHERE word <> '' GROUP BY ALL
), spread AS (
  SELECT word, COUNT(*) AS files FROM counts GROUP BY word
), n AS (
  SELECT COUNT(DISTINCT file_name) AS n FROM text_lines
), scored AS (
  SELECT file_name, word, count, round(count * ln((n + 1) / (files + 1)), 6) AS score
  FROM counts JOIN spread USING (word) CROSS JOIN n WHERE files < n
)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)
                       AS INTEGER) AS rank, word, count, score
FROM scored QUALIFY rank <= 10
