-- Class count, max and mean on every row.
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
s AS (
  SELECT CAST(line->>'$.clazz' AS BIGINT) AS clazz, line->>'$.name' AS name, CAST(line->>'$.score' AS BIGINT) AS score
  FROM o WHERE json_type(line, '$.clazz') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.score') IN ('UBIGINT', 'BIGINT'))
SELECT clazz, name, score, count(*) OVER (PARTITION BY clazz) AS class_rows, max(score) OVER (PARTITION BY clazz) AS class_max, CAST(avg(score) OVER (PARTITION BY clazz) AS DOUBLE) AS class_avg FROM s
