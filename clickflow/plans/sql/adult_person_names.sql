-- Names of valid person records older than 18.
WITH p AS (
  SELECT CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM person_lines),
v AS (
  SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age FROM p
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND f[2] <> '')
SELECT name FROM v WHERE age > 18
