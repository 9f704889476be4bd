-- Ten referrers (field 10 of lines with more than 10 space-split fields) by hits.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines),
c AS (SELECT f[11] AS referrer, count(*) AS hits FROM f WHERE len(f) > 10 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer) AS INTEGER) AS position,
       referrer, hits, CAST(hits AS VARCHAR) || referrer AS label
FROM c ORDER BY hits DESC, referrer LIMIT 10
