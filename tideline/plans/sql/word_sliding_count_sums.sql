-- Per word, on every 2nd occurrence, the sum over the last 5 occurrences (each worth 1).
WITH tok AS (
  SELECT line_id, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (
  SELECT line_id, arrived_at, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS word FROM tok),
n AS (
  SELECT word, row_number() OVER w AS c,
         count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM occ WINDOW w AS (PARTITION BY word ORDER BY arrived_at, line_id, pos))
SELECT word, (c // 2)::BIGINT AS firing, s::BIGINT AS counts
FROM n WHERE c % 2 = 0
