-- Word counts per 10-second window sliding every 5 seconds; each row is in two windows.
WITH t AS (
  SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') AS t0,
         unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM socket_lines),
w AS (SELECT t0 AS window_start, word FROM t UNION ALL SELECT t0 - INTERVAL 5 SECOND, word FROM t)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*) AS count FROM w GROUP BY 1, 3
