-- Distinct valid client addresses of non-empty access lines with every range holding them.
WITH ranges AS (
  SELECT DISTINCT line FROM ip_ranges),
rf AS (SELECT string_split(line, '|') AS f FROM ranges),
r AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[2] AS start_text,
         f[14] AS longitude, f[15] AS latitude
  FROM rf WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')),
c AS (SELECT DISTINCT (CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END)[1] AS ip FROM access_lines WHERE line <> ''),
a AS (SELECT ip AS client_ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
          THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
             + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long FROM c)
SELECT a.client_ip, a.ip_long, r.ip_start, r.ip_end, r.longitude, r.latitude
FROM a LEFT JOIN r ON a.ip_long BETWEEN r.ip_start AND r.ip_end WHERE a.ip_long IS NOT NULL
