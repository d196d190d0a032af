-- Pairs of one user's kept login failures less than 10 s apart.
WITH l AS (SELECT DISTINCT ON (login_id) * FROM login_events),
v AS (
  SELECT *, CAST(event_time AS BIGINT) * 1000 AS event_ms
  FROM l WHERE regexp_full_match(event_time, '[0-9]+') AND TRY_CAST(event_time AS BIGINT) IS NOT NULL),
marked AS (
  SELECT *, max(event_ms) OVER (ORDER BY received_at, login_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v),
fails AS (SELECT * FROM marked WHERE (prior IS NULL OR event_ms >= prior) AND status = 'FAIL')
SELECT a.uid, a.login_id AS first_login_id, b.login_id AS second_login_id,
       a.event_time AS first_event_time, b.event_time AS second_event_time,
       'two login failures within 10 s' AS msg
FROM fails a JOIN fails b ON a.uid = b.uid
WHERE (a.event_ms < b.event_ms OR (a.event_ms = b.event_ms AND a.login_id < b.login_id))
  AND b.event_ms - a.event_ms < 10000
