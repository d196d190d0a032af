-- Per word, counts per event-time session (gap over 2 s), late words dropped.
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
kept AS (SELECT * FROM marked WHERE wm IS NULL OR wm < event_ms + 2000 - 1),
flagged AS (
  SELECT *, CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 2000 THEN 1 ELSE 0 END AS st
  FROM kept WINDOW w AS (PARTITION BY word ORDER BY event_ms, feed_offset)),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY word ORDER BY event_ms, feed_offset ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged)
SELECT word, timezone('UTC', epoch_ms(min(event_ms))) AS session_start,
       timezone('UTC', epoch_ms(max(event_ms) + 2000)) AS session_end, count(*)::BIGINT AS counts
FROM numbered GROUP BY word, sid
