-- Ten top referrers per UTC day of the logged time in fields 3 and 4.
WITH f AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM access_lines),
d AS (
  SELECT CAST(timezone('UTC', try_strptime(substr(f[4] || ' ' || f[5], 2, 26), '%d/%b/%Y:%H:%M:%S %z')) AS DATE) AS day,
         f[11] AS referrer
  FROM f WHERE len(f) > 10
    AND regexp_full_match(f[4] || ' ' || f[5], '\[[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')),
c AS (SELECT day, referrer, count(*) AS hits FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, referrer) AS position FROM c)
SELECT day, CAST(position AS INTEGER) AS position, referrer, hits FROM r WHERE position <= 10
