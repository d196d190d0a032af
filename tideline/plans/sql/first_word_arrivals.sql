-- Each distinct word with the position of its earliest arrival.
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
  WHERE len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL)
SELECT word, arg_min(feed_offset, (arrived_at, feed_offset)) AS first_offset FROM words GROUP BY word
