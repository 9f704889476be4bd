-- Usable ranges (15+ fields, integer start <= end), repeated lines once.
WITH ranges AS (
  SELECT DISTINCT line FROM ip_ranges),
rf AS (SELECT string_split(line, '|') AS f FROM ranges),
r AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[2] AS start_text,
         f[14] AS longitude, f[15] AS latitude
  FROM rf WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+'))
SELECT ip_start, ip_end, start_text, longitude, latitude FROM r WHERE ip_start <= ip_end
