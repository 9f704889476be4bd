-- Path and referrer of every line with more than 10 fields.
WITH f AS (SELECT file_name, line_no, CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines)
SELECT file_name, line_no, f[7] AS path, f[11] AS referrer FROM f WHERE len(f) > 10
