-- Position over the whole table by score desc, clazz, name (nulls first).
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
s AS (
  SELECT CAST(line->>'$.clazz' AS BIGINT) AS clazz, line->>'$.name' AS name, CAST(line->>'$.score' AS BIGINT) AS score
  FROM o WHERE json_type(line, '$.clazz') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.score') IN ('UBIGINT', 'BIGINT'))
SELECT row_number() OVER (ORDER BY score DESC, clazz, name ASC NULLS FIRST) AS position, clazz, name, score FROM s
