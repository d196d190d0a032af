-- LOGIN counts per platform and 2 s event-time window (2 s watermark delay over all valid rows).
WITH l AS (SELECT DISTINCT ON (login_id) * FROM login_events),
v AS (
  SELECT *, CAST(event_time AS BIGINT) * 1000 AS event_ms
  FROM l WHERE regexp_full_match(event_time, '[0-9]+') AND TRY_CAST(event_time AS BIGINT) IS NOT NULL),
marked AS (
  SELECT *, max(event_ms) OVER (ORDER BY received_at, login_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM v),
win AS (SELECT *, event_ms - (((event_ms % 2000) + 2000) % 2000) AS ws FROM marked)
SELECT true AS is_add, platform, timezone('UTC', epoch_ms(ws)) AS window_start,
       timezone('UTC', epoch_ms(ws + 2000)) AS window_end, count(*)::BIGINT AS counts
FROM win WHERE status = 'LOGIN' AND (wm IS NULL OR wm < ws + 2000 - 1)
GROUP BY platform, ws
