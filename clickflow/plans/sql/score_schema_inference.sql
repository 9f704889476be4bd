-- Per top-level key of JSON object lines: BIGINT if all non-null values are integers, else STRING.
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
k AS (SELECT unnest(json_keys(line)) AS key, line FROM o),
t AS (SELECT key, json_type(line, '$."' || key || '"') AS kind FROM k)
SELECT key AS column_name,
       CASE WHEN count(*) FILTER (WHERE kind <> 'NULL') > 0
             AND bool_and(kind IN ('UBIGINT', 'BIGINT') OR kind = 'NULL') THEN 'BIGINT' ELSE 'STRING' END AS data_type,
       true AS nullable
FROM t GROUP BY key
