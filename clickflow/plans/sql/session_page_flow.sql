-- Moves between targets within client visits, with entries (no origin) and exits (no destination).
WITH m AS (
  SELECT DISTINCT file_name, line_no, line,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$',
                        ['client_ip', 'ident', 'usr', 'logged', 'method', 'target']) AS f
  FROM access_lines
  WHERE regexp_full_match(line, '([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?')),
hits AS (
  SELECT file_name, line_no, f.client_ip AS client_ip, f.target AS target,
         timezone('UTC', try_strptime(f.logged, '%d/%b/%Y:%H:%M:%S %z')) AS ts
  FROM m WHERE try_strptime(f.logged, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
  FROM hits WINDOW w AS (PARTITION BY client_ip ORDER BY ts, file_name, line_no)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY client_ip ORDER BY ts, file_name, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM g),
steps AS (
  SELECT lag(target) OVER w AS from_target, target AS to_target, lead(target) OVER w AS following
  FROM v WINDOW w AS (PARTITION BY client_ip, visit ORDER BY ts, file_name, line_no))
SELECT from_target, to_target, count(*) AS moves FROM steps GROUP BY 1, 2
UNION ALL
SELECT to_target, NULL, count(*) FROM steps WHERE following IS NULL GROUP BY 1
