-- Each valid reading's temperature times ten.
WITH sf AS (SELECT DISTINCT ON (feed_offset) feed_offset, arrived_at, value FROM sensor_feed),
sp AS (SELECT feed_offset, arrived_at, string_split(value, chr(9)) AS f FROM sf),
st AS (
  SELECT feed_offset, arrived_at, len(f) AS nf,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c
  FROM sp),
readings AS (
  SELECT feed_offset, arrived_at, a AS sensor_id, CAST(b AS BIGINT) AS event_ms, CAST(c AS DOUBLE) AS temperature
  FROM st
  WHERE nf >= 3 AND length(a) > 0
    AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
    AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(c AS DOUBLE)))
SELECT feed_offset, sensor_id, temperature * 10 AS scaled FROM readings
