-- Occurrences per word: lines lose trailing spaces and split on single spaces.
SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines) GROUP BY 1
