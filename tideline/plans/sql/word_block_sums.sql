-- Per word, every complete block of 2 occurrences.
WITH tok AS (
  SELECT line_id, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (
  SELECT line_id, arrived_at, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS word FROM tok),
n AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS c FROM occ)
SELECT word, (c // 2)::BIGINT AS block, 2::BIGINT AS counts
FROM n WHERE c % 2 = 0
