-- Goods per category, most first.
SELECT category, count(*)::BIGINT AS counts FROM goods GROUP BY category ORDER BY counts DESC
