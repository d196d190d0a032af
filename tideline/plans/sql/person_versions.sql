-- From when to when each name and age of a person held.
WITH told AS (
  SELECT *, row_number() OVER w AS place, lag(name) OVER w AS old_name, lag(age) OVER w AS old_age
  FROM person_rows WINDOW w AS (PARTITION BY id ORDER BY written_at, write_id)),
starts AS (
  SELECT * FROM told
  WHERE place = 1 OR name IS DISTINCT FROM old_name OR age IS DISTINCT FROM old_age)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, age, written_at AS valid_from,
       lead(written_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY written_at, write_id)
