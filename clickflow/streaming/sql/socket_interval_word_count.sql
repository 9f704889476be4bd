-- Word counts per 5-second interval of arrival time, epoch-aligned, [start, end).
WITH w AS (SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrived_at), TIMESTAMP '1970-01-01') AS window_start,
                  unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM socket_lines)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count FROM w GROUP BY 1, 3
