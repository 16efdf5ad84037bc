stock AS (
  SELECT c.product_id, coalesce(sum(s.quantity::BIGINT), 0)::BIGINT AS total_stock
  FROM (SELECT DISTINCT product_id FROM catalog_products) c LEFT JOIN stock_latest s USING (product_id)
  GROUP BY c.product_id
),
recent AS (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts
  FROM clean_events
  WHERE event_type IN ('view', 'cart')
    AND event_ms > (SELECT max(event_ms) FROM clean_events) - 86400000
    AND event_ms <= (SELECT max(event_ms) FROM clean_events)
  GROUP BY product_id
)
SELECT s.product_id, s.total_stock, r.views, r.carts FROM stock s JOIN recent r USING (product_id)
WHERE s.total_stock <= 0
