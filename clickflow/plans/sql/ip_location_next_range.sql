-- Holding range, else the next range up, else the last range.
WITH ranges AS (
  SELECT DISTINCT line FROM ip_ranges),
rf AS (SELECT string_split(line, '|') AS f FROM ranges),
r AS (
  SELECT CAST(f[3] AS BIGINT) AS ip_start, CAST(f[4] AS BIGINT) AS ip_end, f[2] AS start_text,
         f[14] AS longitude, f[15] AS latitude
  FROM rf WHERE len(f) >= 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')),
h AS (SELECT capture_file, string_split(line, '|')[2] AS ip FROM http_lines WHERE len(string_split(line, '|')) >= 2),
a AS (SELECT row_number() OVER () AS rid, capture_file, ip, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
          THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
             + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long FROM h),
pick AS (
  SELECT a.rid,
         coalesce(max(CASE WHEN a.ip_long BETWEEN r.ip_start AND r.ip_end THEN r.ip_start END),
                  min(CASE WHEN r.ip_start > a.ip_long THEN r.ip_start END),
                  max(r.ip_start)) AS start
  FROM a, r WHERE a.ip_long IS NOT NULL GROUP BY a.rid)
SELECT a.capture_file, a.ip, a.ip_long, r.ip_end, r.longitude, r.latitude
FROM a LEFT JOIN pick p ON a.rid = p.rid LEFT JOIN r ON r.ip_start = p.start
