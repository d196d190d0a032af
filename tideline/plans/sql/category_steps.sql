-- Users per goods category who browsed, then put something in the cart, then bought.
WITH placed AS (
  SELECT e.user_id, g.category, e.event_type, (m.epoch_ms, e.log_id) AS moment
  FROM @browse_events e JOIN @browse_event_millis m USING (log_id)
  JOIN goods g ON e.product_id = 'product_' || CAST(g.goods_id AS VARCHAR)
  WHERE m.epoch_ms IS NOT NULL),
browsed AS (SELECT user_id, category, min(moment) AS moment FROM placed WHERE event_type = 'browse' GROUP BY ALL),
carted AS (
  SELECT p.user_id, p.category, min(p.moment) AS moment
  FROM placed p JOIN browsed b ON p.user_id = b.user_id AND p.category IS NOT DISTINCT FROM b.category AND p.moment > b.moment
  WHERE p.event_type = 'cart' GROUP BY ALL),
bought AS (
  SELECT DISTINCT p.user_id, p.category
  FROM placed p JOIN carted c ON p.user_id = c.user_id AND p.category IS NOT DISTINCT FROM c.category AND p.moment > c.moment
  WHERE p.event_type = 'buy')
SELECT category, count(*) AS browsed_users,
       (SELECT count(*) FROM carted c WHERE c.category IS NOT DISTINCT FROM b.category) AS carted_users,
       (SELECT count(*) FROM bought c WHERE c.category IS NOT DISTINCT FROM b.category) AS bought_users
FROM browsed b GROUP BY category
