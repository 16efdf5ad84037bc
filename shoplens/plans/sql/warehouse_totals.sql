SELECT s.warehouse_id, sum(s.quantity::BIGINT) AS total_stock
FROM catalog_products c JOIN stock_latest s USING (product_id) GROUP BY s.warehouse_id
