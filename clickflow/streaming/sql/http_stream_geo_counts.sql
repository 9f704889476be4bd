-- Capture hits per day and location for timed lines with an address inside a range.
WITH ranges AS (SELECT DISTINCT line FROM ip_ranges),
rf AS (SELECT string_split(line, '|') AS f FROM ranges),
r AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[14] AS longitude, f[15] AS latitude
  FROM rf WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')),
h AS (SELECT string_split(line, '|') AS f FROM http_lines),
a AS (
  SELECT try_strptime(substr(f[1], 1, 8), '%Y%m%d')::DATE AS day, f[2] AS ip FROM h
  WHERE regexp_matches(f[1], '^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')),
v AS (
  SELECT day, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
          THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
             + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long
  FROM a WHERE day IS NOT NULL)
SELECT v.day, r.longitude, r.latitude, count(*) AS hits
FROM v JOIN r ON v.ip_long BETWEEN r.ip_start AND r.ip_end GROUP BY 1, 2, 3
