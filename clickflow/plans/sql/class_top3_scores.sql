-- Rows ranked at most 3 in their class, ties sharing a rank.
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
s AS (
  SELECT CAST(line->>'$.clazz' AS BIGINT) AS clazz, line->>'$.name' AS name, CAST(line->>'$.score' AS BIGINT) AS score
  FROM o WHERE json_type(line, '$.clazz') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.score') IN ('UBIGINT', 'BIGINT')),
r AS (SELECT clazz, name, score, CAST(rank() OVER (PARTITION BY clazz ORDER BY score DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 3
