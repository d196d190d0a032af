-- Every emission of 2 s windows that accept late words for 3 s more.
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
  SELECT word, feed_offset, arrived_at, event_ms, ws,
         CASE WHEN wm IS NULL OR wm < ws + 2000 - 1 THEN 'on_time'
              WHEN wm < ws + 2000 - 1 + 3000 THEN 'late' ELSE 'dropped' END AS cls
  FROM (SELECT *, event_ms - (((event_ms % 2000) + 2000) % 2000) AS ws FROM marked)),
base AS (
  SELECT word, ws, list_sort(list_distinct(list(event_ms))) AS s FROM win WHERE cls = 'on_time' GROUP BY word, ws),
late AS (
  SELECT word, ws, row_number() OVER w AS rk, list(event_ms) OVER (w ROWS UNBOUNDED PRECEDING) AS seen
  FROM win WHERE cls = 'late' WINDOW w AS (PARTITION BY word, ws ORDER BY arrived_at, feed_offset))
SELECT word, timezone('UTC', epoch_ms(ws)) AS window_start, timezone('UTC', epoch_ms(ws + 2000)) AS window_end,
       1 AS firing, false AS is_late, s AS ts_set
FROM base
UNION ALL
SELECT l.word, timezone('UTC', epoch_ms(l.ws)), timezone('UTC', epoch_ms(l.ws + 2000)),
       (l.rk + CASE WHEN b.s IS NULL THEN 0 ELSE 1 END)::INTEGER, true,
       list_sort(list_distinct(list_concat(coalesce(b.s, []::BIGINT[]), l.seen)))
FROM late l LEFT JOIN base b ON l.word = b.word AND l.ws = b.ws
