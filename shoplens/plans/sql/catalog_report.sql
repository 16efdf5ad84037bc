SELECT 'category' AS section, category, count(*) AS product_count,
       round(avg(price), 2)::DECIMAL(18,2) AS avg_price, NULL::VARCHAR AS warehouse_id, NULL::BIGINT AS total_stock
FROM enriched WHERE price IS NOT NULL GROUP BY category
UNION ALL
SELECT 'warehouse', NULL, NULL, NULL, s.warehouse_id, sum(s.quantity::BIGINT)
FROM catalog_products c JOIN stock_latest s USING (product_id) GROUP BY s.warehouse_id
