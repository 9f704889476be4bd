-- Lines per raw status field (field 8) of lines with at least 9 fields.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines)
SELECT f[9] AS status, count(*) AS hits FROM f WHERE len(f) >= 9 GROUP BY 1
