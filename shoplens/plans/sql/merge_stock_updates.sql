SELECT product_id, warehouse_id, quantity, stock_seq FROM stock_latest
