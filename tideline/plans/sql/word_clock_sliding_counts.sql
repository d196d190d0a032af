-- Word counts per 15-second window of the arrival clock, sliding every 5 seconds.
WITH tok AS (
  SELECT epoch_us(arrived_at) AS us,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (SELECT us - (((us % 5000000) + 5000000) % 5000000) AS last_ws, unnest(toks) AS word FROM tok),
win AS (SELECT word, last_ws - k * 5000000 AS ws FROM occ, range(0, 3) r(k))
SELECT word, timezone('UTC', make_timestamp(ws)) AS window_start, timezone('UTC', make_timestamp(ws + 15000000)) AS window_end,
       count(*)::BIGINT AS counts
FROM win GROUP BY word, ws
