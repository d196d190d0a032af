-- Running word counts as a retract changelog.
WITH tok AS (
  SELECT line_id, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (
  SELECT line_id, arrived_at, unnest(range(1, len(toks) + 1))::INTEGER AS pos, unnest(toks) AS word FROM tok),
n AS (
  SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS c FROM occ)
SELECT line_id, pos, true AS is_add, word, c::BIGINT AS counts FROM n
UNION ALL
SELECT line_id, pos, false AS is_add, word, (c - 1)::BIGINT AS counts FROM n WHERE c > 1
