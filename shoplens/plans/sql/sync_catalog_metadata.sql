described AS (SELECT DISTINCT product_id, name, category FROM catalog_products),
clashing AS (SELECT product_id FROM described GROUP BY product_id HAVING count(*) > 1),
target AS (
  SELECT d.product_id, d.name, d.category, coalesce(p.price::DOUBLE, m.base_price) AS base_price
  FROM described d LEFT JOIN price_one p USING (product_id) LEFT JOIN meta_latest m USING (product_id)
  WHERE d.product_id NOT IN (SELECT product_id FROM clashing)
)
SELECT product_id, 'conflict' AS change, NULL AS name, NULL AS category, NULL::DOUBLE AS base_price FROM clashing
UNION ALL
SELECT product_id, 'insert', name, category, base_price FROM target WHERE product_id NOT IN (SELECT product_id FROM meta_latest)
UNION ALL
SELECT t.product_id, 'update', t.name, t.category, t.base_price FROM target t JOIN meta_latest m USING (product_id)
WHERE (t.name, t.category, t.base_price) IS DISTINCT FROM (m.name, m.category, m.base_price)
UNION ALL
SELECT product_id, 'delete', NULL, NULL, NULL FROM meta_latest WHERE product_id NOT IN (SELECT product_id FROM catalog_products)
