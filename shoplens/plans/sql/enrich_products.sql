maps AS (
  SELECT product_id, map_from_entries(list((warehouse_id, quantity) ORDER BY warehouse_id)) AS warehouse_stock
  FROM stock_latest GROUP BY product_id
)
SELECT c.product_id, c.name, c.category, c.description, p.price, p.currency,
       coalesce(m.warehouse_stock, MAP {}::MAP(VARCHAR, INTEGER)) AS warehouse_stock
FROM catalog_products c LEFT JOIN price_one p USING (product_id) LEFT JOIN maps m USING (product_id)
