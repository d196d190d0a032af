-- Purchases, buyers and revenue of the campaign through which each purchase's buyer last came.
WITH named AS (
  SELECT DISTINCT ON (log_id) log_id,
         CASE WHEN json_type(json, '$.ref') = 'VARCHAR' THEN nullif(json_extract_string(json, '$.ref'), '') END AS ref
  FROM browse_log WHERE json_valid(json)),
credited AS (
  SELECT e.*, last_value(n.ref IGNORE NULLS) OVER (
           PARTITION BY e.user_id ORDER BY m.epoch_ms, e.log_id ROWS UNBOUNDED PRECEDING) AS campaign
  FROM @browse_events e JOIN @browse_event_millis m USING (log_id) JOIN named n USING (log_id)
  WHERE m.epoch_ms IS NOT NULL)
SELECT campaign, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(product_price) AS revenue
FROM credited WHERE event_type = 'buy' GROUP BY campaign
