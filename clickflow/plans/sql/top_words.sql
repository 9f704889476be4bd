-- Twenty most frequent words, ties by word.
WITH c AS (SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c ORDER BY count DESC, word LIMIT 20
