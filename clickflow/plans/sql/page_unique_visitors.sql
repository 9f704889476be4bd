-- Distinct clients (field 0) and views per target (field 6) of lines with at least 7 fields.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines)
SELECT f[7] AS target, count(DISTINCT f[1]) AS visitors, count(*) AS views FROM f WHERE len(f) >= 7 GROUP BY 1
