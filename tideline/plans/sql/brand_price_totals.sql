-- Total list price per brand.
SELECT brand, sum(list_price) AS price_sum FROM goods GROUP BY brand
