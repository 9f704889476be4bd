-- Hits per referring host of lines with more than 10 fields; "-" kept, non-URLs null.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines),
r AS (SELECT regexp_replace(regexp_replace(f[11], '^"', ''), '"\r?$', '') AS ref FROM f WHERE len(f) > 10)
SELECT CASE WHEN ref = '-' THEN '-'
            ELSE nullif(regexp_extract(ref, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1), '') END AS host,
       count(*) AS hits
FROM r GROUP BY 1
