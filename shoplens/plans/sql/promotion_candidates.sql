conversion AS (
  SELECT product_id, count(first_view) AS viewers, count(*) FILTER (WHERE last_purchase >= first_view) AS converters
  FROM (SELECT product_id, user_id, min(event_ms) FILTER (WHERE event_type = 'view') AS first_view,
               max(event_ms) FILTER (WHERE event_type = 'purchase') AS last_purchase
        FROM clean_events WHERE user_id IS NOT NULL GROUP BY ALL)
  GROUP BY product_id HAVING count(first_view) > 0
),
products AS (
  SELECT m.product_id, name, category, base_price, viewers, converters, median(viewers) OVER w AS median_viewers,
         sum(converters) OVER w / sum(viewers) OVER w AS category_rate
  FROM meta_latest m JOIN conversion USING (product_id) WINDOW w AS (PARTITION BY category)
),
units AS (SELECT product_id, sum(quantity::BIGINT)::BIGINT AS total_stock FROM stock_latest GROUP BY product_id)
SELECT product_id, name, category, base_price, viewers, converters / viewers AS purchase_rate, category_rate, total_stock
FROM products JOIN units USING (product_id)
WHERE total_stock > 0 AND viewers >= median_viewers AND converters / viewers < category_rate
