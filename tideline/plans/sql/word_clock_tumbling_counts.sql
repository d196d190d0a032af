-- Word counts per 5-second window of the arrival clock.
WITH tok AS (
  SELECT epoch_us(arrived_at) AS us,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (SELECT us - (((us % 5000000) + 5000000) % 5000000) AS ws, unnest(toks) AS word FROM tok)
SELECT word, timezone('UTC', make_timestamp(ws)) AS window_start, timezone('UTC', make_timestamp(ws + 5000000)) AS window_end,
       count(*)::BIGINT AS counts
FROM occ GROUP BY word, ws
