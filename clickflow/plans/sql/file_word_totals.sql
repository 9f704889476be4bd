-- Lines, words and distinct words per file.
WITH t AS (SELECT file_name, CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS w FROM text_lines),
d AS (SELECT file_name, count(DISTINCT word) AS distinct_words FROM (SELECT file_name, unnest(w) AS word FROM t) GROUP BY 1)
SELECT t.file_name, count(*) AS lines, CAST(sum(len(w)) AS BIGINT) AS words,
       coalesce(any_value(d.distinct_words), 0) AS distinct_words
FROM t LEFT JOIN d USING (file_name) GROUP BY t.file_name
