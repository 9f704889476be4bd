-- Student rows: comma fields as written, bad integers and empty names null.
WITH p AS (SELECT CASE WHEN regexp_replace(line, ',+$', '') = '' AND line <> '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM student_lines)
SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
       CASE WHEN f[2] <> '' THEN f[2] END AS name,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
FROM p
