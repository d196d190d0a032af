-- Name and age of students older than 20.
WITH body AS (SELECT * FROM roster_lines WHERE line_no <> 1 AND value <> ''),
f AS (SELECT path, line_no, string_split(value, '|') AS c FROM body),
rows AS (
  SELECT CAST(c[1] AS INTEGER) AS id, c[2] AS name, CAST(c[3] AS INTEGER) AS age, c[4] AS gender, c[5] AS course,
         CAST(c[6] AS INTEGER) AS score, path, line_no
  FROM f
  WHERE len(c) = 6
    AND regexp_full_match(c[1], '[+-]?[0-9]+') AND TRY_CAST(c[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(c[3], '[+-]?[0-9]+') AND TRY_CAST(c[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(c[6], '[+-]?[0-9]+') AND TRY_CAST(c[6] AS INTEGER) IS NOT NULL)
SELECT name, age FROM rows WHERE age > 20
