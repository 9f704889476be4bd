-- Ten busiest clients (text before the first space) of non-empty lines, with their share.
WITH c AS (SELECT split_part(line, ' ', 1) AS client, count(*) AS hits FROM access_lines WHERE line <> '' GROUP BY 1),
t AS (SELECT sum(hits) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, client) AS INTEGER) AS position, client, hits,
       hits / total AS share
FROM c, t ORDER BY hits DESC, client LIMIT 10
