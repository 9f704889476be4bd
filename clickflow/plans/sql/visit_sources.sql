-- Visits per referrer of their first hit, with all their hits.
WITH m AS (
  SELECT DISTINCT file_name, line_no, line,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$',
                        ['client_ip', 'ident', 'usr', 'logged', 'method', 'target', 'protocol', 'status', 'bytes', 'referrer']) AS f
  FROM access_lines
  WHERE regexp_full_match(line, '([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?')),
hits AS (
  SELECT file_name, line_no, f.client_ip AS client_ip, f.target AS target, CASE WHEN suffix(line, '"') THEN f.referrer END AS referrer,
         timezone('UTC', try_strptime(f.logged, '%d/%b/%Y:%H:%M:%S %z')) AS ts
  FROM m WHERE try_strptime(f.logged, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
  FROM hits WINDOW w AS (PARTITION BY client_ip ORDER BY ts, file_name, line_no)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY client_ip ORDER BY ts, file_name, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM g),
visits AS (
  SELECT client_ip, visit, count(*) AS hits, first(referrer ORDER BY ts, file_name, line_no) AS source
  FROM v GROUP BY client_ip, visit)
SELECT source, count(*) AS visits, sum(hits) AS hits, count(*) FILTER (hits = 1) AS single_hit_visits
FROM visits GROUP BY source
