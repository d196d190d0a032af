-- Epoch milliseconds of each valid event's date-time text (lenient, UTC).
WITH b AS (SELECT DISTINCT ON (log_id) * FROM browse_log),
j AS (
  SELECT log_id, received_at, json,
         json_valid(json) AND json_type(json) = 'OBJECT' AS obj
  FROM b),
t AS (
  SELECT log_id, received_at, json,
         json_type(json, '$.userID') AS ut, json_extract_string(json, '$.userID') AS u,
         json_type(json, '$.eventTime') AS tt, json_type(json, '$.eventType') AS et,
         json_type(json, '$.productID') AS pt, json_type(json, '$.productPrice') AS prt
  FROM j WHERE obj),
events AS (
  SELECT log_id, received_at, CAST(u AS INTEGER) AS user_id,
         json_extract_string(json, '$.eventTime') AS event_time,
         json_extract_string(json, '$.eventType') AS event_type,
         json_extract_string(json, '$.productID') AS product_id,
         TRY_CAST(json_extract_string(json, '$.productPrice') AS DOUBLE) AS product_price
  FROM t
  WHERE ((ut IN ('BIGINT', 'UBIGINT') AND TRY_CAST(u AS INTEGER) IS NOT NULL)
         OR (ut = 'VARCHAR' AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL))
    AND tt = 'VARCHAR' AND et = 'VARCHAR' AND pt = 'VARCHAR'
    AND (prt IS NULL OR prt IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')))
SELECT log_id, event_time, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND CAST(substr(event_time, 1, 4) AS INTEGER) >= 1
       THEN epoch_ms(make_date(CAST(substr(event_time, 1, 4) AS INTEGER), 1, 1)
                     + to_months(CAST(substr(event_time, 6, 2) AS INTEGER) - 1)
                     + to_days(CAST(substr(event_time, 9, 2) AS INTEGER) - 1))
            + (CAST(substr(event_time, 12, 2) AS BIGINT) * 3600 + CAST(substr(event_time, 15, 2) AS BIGINT) * 60
               + CAST(substr(event_time, 18, 2) AS BIGINT)) * 1000
  END AS epoch_ms FROM events
