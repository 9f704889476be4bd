-- Best integer score and row count per integer clazz of JSON object lines.
WITH o AS (SELECT line FROM score_json WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT CAST(line->>'$.clazz' AS BIGINT) AS clazz,
       max(CASE WHEN json_type(line, '$.score') IN ('UBIGINT', 'BIGINT') THEN CAST(line->>'$.score' AS BIGINT) END) AS max_score,
       count(*) AS rows
FROM o WHERE json_type(line, '$.clazz') IN ('UBIGINT', 'BIGINT') GROUP BY 1
