-- Rows with a valid id and non-empty name; age null when invalid or missing.
WITH p AS (SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM person_lines),
t AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         CASE WHEN f[2] <> '' THEN f[2] END AS name,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
  FROM p)
SELECT id, name, age FROM t WHERE id IS NOT NULL AND name IS NOT NULL ORDER BY age NULLS FIRST
