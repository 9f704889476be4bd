-- Mean of non-null integer salaries over JSON object lines.
WITH e AS (
  SELECT line->>'$.dept' AS dept,
         CASE WHEN json_type(line, '$.salary') IN ('UBIGINT', 'BIGINT') THEN CAST(line->>'$.salary' AS BIGINT) END AS salary
  FROM employee_json WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT CAST(avg(salary) AS DOUBLE) AS mean_salary FROM e
