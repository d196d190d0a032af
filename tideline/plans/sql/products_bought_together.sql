-- The ten products that most buyers of a product also bought.
WITH buys AS (SELECT DISTINCT user_id, product_id FROM @browse_events WHERE event_type = 'buy'),
counted AS (
  SELECT a.product_id, b.product_id AS also_product_id, count(*) AS users
  FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY users DESC, also_product_id) AS rank FROM counted)
SELECT product_id, rank, also_product_id, users FROM ranked WHERE rank <= 10
