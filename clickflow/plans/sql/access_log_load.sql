-- Typed hits: well-formed combined-log lines, one per (file_name, line_no), time in UTC.
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn FROM access_lines) WHERE rn = 1),
m AS (
  SELECT file_name, line_no, server, line,
         regexp_full_match(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$') AS ok,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 1) AS client_ip,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 3) AS user_name,
         timezone('UTC', try_strptime(regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 4), '%d/%b/%Y:%H:%M:%S %z')) AS ts,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 5) AS method,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 6) AS target,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 7) AS protocol,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 8) AS status,
         regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-)(?: "([^"]*)" "([^"]*)")?$', 9) AS bytes,
         regexp_extract(line, ' "([^"]*)" "([^"]*)"$', 1) AS referrer,
         regexp_extract(line, ' "([^"]*)" "([^"]*)"$', 2) AS agent
  FROM once),
hits AS (
  SELECT file_name, line_no, server, client_ip, user_name, ts, method, target, protocol,
         CAST(status AS INTEGER) AS status,
         CASE WHEN bytes = '-' THEN NULL ELSE CAST(bytes AS BIGINT) END AS bytes,
         CASE WHEN suffix(line, '"') THEN referrer END AS referrer,
         CASE WHEN suffix(line, '"') THEN agent END AS agent
  FROM m WHERE ok AND ts IS NOT NULL)
SELECT * FROM hits
