-- Name of the class's first row by score desc, name asc (nulls first).
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
s AS (
  SELECT CAST(line->>'$.clazz' AS BIGINT) AS clazz, line->>'$.name' AS name, CAST(line->>'$.score' AS BIGINT) AS score
  FROM o WHERE json_type(line, '$.clazz') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.score') IN ('UBIGINT', 'BIGINT'))
SELECT clazz, name, score, first_value(name) OVER (PARTITION BY clazz ORDER BY score DESC, name ASC NULLS FIRST) AS top_name FROM s
