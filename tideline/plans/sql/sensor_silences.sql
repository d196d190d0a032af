-- Times of over a minute in which a sensor sent no valid reading.
WITH told AS (
  SELECT sensor_id, arrived_at AS silent_from,
         lead(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at, feed_offset) AS silent_until
  FROM @sensor_readings)
SELECT sensor_id, silent_from, silent_until FROM told
WHERE coalesce(silent_until, (SELECT max(arrived_at) FROM sensor_feed)) - silent_from > INTERVAL 1 MINUTE
