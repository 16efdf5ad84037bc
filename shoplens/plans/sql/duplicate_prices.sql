SELECT product_id, count(*) AS price_rows FROM product_prices
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
