-- Per word and 4 s event-time window sliding by 2 s, the distinct event times of on-time words.
WITH wf AS (SELECT DISTINCT ON (feed_offset) feed_offset, arrived_at, value FROM word_feed),
wp AS (
  SELECT feed_offset, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS p
  FROM wf),
words AS (
  SELECT feed_offset, arrived_at, p[1] AS word, CAST(p[2] AS BIGINT) AS event_ms
  FROM wp
  WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL),
marked AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrived_at, feed_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM words),
win AS (
  SELECT word, event_ms, wm, event_ms - (((event_ms % 2000) + 2000) % 2000) - k * 2000 AS ws
  FROM marked, range(0, 2) r(k))
SELECT word, timezone('UTC', epoch_ms(ws)) AS window_start, timezone('UTC', epoch_ms(ws + 4000)) AS window_end,
       list_sort(list_distinct(list(event_ms))) AS ts_set
FROM win WHERE wm IS NULL OR wm < ws + 4000 - 1
GROUP BY word, ws
