-- Buyers graded 1 to 5 by the share of buyers with a smaller last purchase time, number of purchases and sum spent.
WITH buyers AS (
  SELECT user_id, max(epoch_ms) AS last_buy_ms, count(*) AS purchases,
         coalesce(sum(CAST(round(product_price * 100) AS BIGINT)), 0)::BIGINT AS spent_cents
  FROM @browse_events e JOIN @browse_event_millis m USING (log_id) WHERE event_type = 'buy' AND epoch_ms IS NOT NULL GROUP BY user_id)
SELECT user_id, last_buy_ms, purchases, spent_cents,
       1 + (5 * (rank() OVER (ORDER BY last_buy_ms) - 1)) // count(*) OVER () AS recency_score,
       1 + (5 * (rank() OVER (ORDER BY purchases) - 1)) // count(*) OVER () AS frequency_score,
       1 + (5 * (rank() OVER (ORDER BY spent_cents) - 1)) // count(*) OVER () AS money_score
FROM buyers
