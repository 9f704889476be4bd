-- Per referrer, targets ranked by hits (ties share a rank), rank at most 3.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines),
c AS (SELECT f[11] AS referrer, f[7] AS target, count(*) AS hits FROM f WHERE len(f) > 10 GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY referrer ORDER BY hits DESC) AS INTEGER) AS rank FROM c)
SELECT referrer, target, hits, rank FROM r WHERE rank <= 3
