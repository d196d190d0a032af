-- The three most viewed products of every hour that starts at a multiple of five minutes.
WITH viewed AS (
  SELECT e.product_id, m.epoch_ms
  FROM @browse_events e JOIN @browse_event_millis m USING (log_id)
  WHERE e.event_type = 'browse' AND m.epoch_ms IS NOT NULL),
placed AS (
  SELECT product_id, CAST(floor(epoch_ms / 300000.0) AS BIGINT) * 300000 - i * 300000 AS window_start_ms
  FROM viewed, range(12) r(i)),
counted AS (SELECT window_start_ms, product_id, count(*) AS views FROM placed GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, product_id) AS rank FROM counted)
SELECT window_start_ms, rank, product_id, views FROM ranked WHERE rank <= 3
