-- One row per word of every line with its 1-based position.
WITH tok AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT line_id, unnest(range(1, len(toks) + 1))::INTEGER AS pos, unnest(toks) AS word
FROM tok
