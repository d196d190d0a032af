-- The last temperature before the end of each minute, per sensor; gaps of up to an hour are filled.
WITH minutes AS (
  SELECT *, CAST(floor(event_ms / 60000.0) AS BIGINT) * 60000 AS minute_start_ms,
         lead(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms, feed_offset) AS next_ms
  FROM @sensor_readings),
held AS (
  SELECT sensor_id, minute_start_ms, last(temperature ORDER BY event_ms, feed_offset) AS temperature, count(*) AS readings,
         last(event_ms ORDER BY event_ms, feed_offset) AS last_ms, last(next_ms ORDER BY event_ms, feed_offset) AS next_ms
  FROM minutes GROUP BY ALL)
SELECT sensor_id, minute_start_ms, temperature, readings FROM held
UNION ALL
SELECT sensor_id, minute_start_ms + 60000 * i, temperature, 0
FROM held, range(1, 61) r(i)
WHERE next_ms - last_ms <= 3600000 AND minute_start_ms + 60000 * (i + 1) <= next_ms
