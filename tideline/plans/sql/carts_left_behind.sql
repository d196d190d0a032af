-- Carts of users who were last seen more than 30 minutes before the latest event.
WITH events AS (
  SELECT e.*, m.epoch_ms FROM @browse_events e JOIN @browse_event_millis m USING (log_id) WHERE m.epoch_ms IS NOT NULL),
seen AS (SELECT user_id, max(epoch_ms) AS last_seen_ms FROM events GROUP BY user_id),
latest AS (
  SELECT DISTINCT ON (user_id, product_id) user_id, product_id, event_type, product_price
  FROM events WHERE event_type IN ('cart', 'buy') ORDER BY user_id, product_id, epoch_ms DESC, log_id DESC)
SELECT user_id, last_seen_ms, list(product_id ORDER BY product_id) AS products, sum(product_price) AS cart_value
FROM latest JOIN seen USING (user_id)
WHERE event_type = 'cart' AND (SELECT max(epoch_ms) FROM events) - last_seen_ms > 1800000
GROUP BY user_id, last_seen_ms
