-- Every word occurrence with the word's running count in (arrived_at, line_id, pos) order.
WITH tok AS (
  SELECT line_id, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (
  SELECT line_id, arrived_at, unnest(range(1, len(toks) + 1))::INTEGER AS pos, unnest(toks) AS word FROM tok)
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos)::BIGINT AS counts
FROM occ
