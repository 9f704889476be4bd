-- Capture lines per outcome: invalid, inside, gap, below, above.
WITH ranges AS (
  SELECT DISTINCT line FROM ip_ranges),
rf AS (SELECT string_split(line, '|') AS f FROM ranges),
r AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[2] AS start_text,
         f[14] AS longitude, f[15] AS latitude
  FROM rf WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')),
a AS (SELECT CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
          THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
             + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long FROM (SELECT string_split(line, '|')[2] AS ip FROM http_lines)),
span AS (SELECT min(ip_start) AS lo, max(ip_end) AS hi FROM r),
o AS (
  SELECT CASE WHEN ip_long IS NULL THEN 'invalid'
              WHEN EXISTS (SELECT 1 FROM r WHERE a.ip_long BETWEEN r.ip_start AND r.ip_end) THEN 'inside'
              WHEN ip_long < lo THEN 'below' WHEN ip_long > hi THEN 'above' ELSE 'gap' END AS outcome
  FROM a, span)
SELECT outcome, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share FROM o GROUP BY 1
