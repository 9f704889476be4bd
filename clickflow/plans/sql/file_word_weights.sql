-- Words of each file with their count times the logarithm of how rare they are among files.
WITH w AS (
  SELECT file_name, unnest(CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines),
c AS (SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2)
SELECT file_name, word, count, count(*) OVER (PARTITION BY word) AS files,
       count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
