SELECT product_id, list({'stock_seq': stock_seq, 'warehouse_id': warehouse_id, 'quantity': quantity} ORDER BY stock_seq) AS rows
FROM stock_levels WHERE product_id IS NOT NULL GROUP BY product_id
