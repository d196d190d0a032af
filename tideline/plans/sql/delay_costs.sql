-- Readings and sensor minutes lost at each watermark delay.
WITH marked AS (
  SELECT sensor_id, CAST(floor(event_ms / 60000.0) AS BIGINT) * 60000 + 60000 AS window_end,
         max(event_ms) OVER (ORDER BY arrived_at, feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM @sensor_readings),
lost AS (
  SELECT d AS delay_seconds, sensor_id, window_end, count(*) AS readings,
         count(*) FILTER (latest - d * 1000 >= window_end - 1) AS lost
  FROM marked, unnest([0, 1, 2, 5, 10, 30, 60, 300, 900, 1800]) t(d) GROUP BY ALL)
SELECT delay_seconds, sum(lost)::BIGINT AS lost_readings, count(*) FILTER (lost > 0) AS damaged_windows,
       count(*) FILTER (lost = readings) AS missing_windows
FROM lost GROUP BY delay_seconds
