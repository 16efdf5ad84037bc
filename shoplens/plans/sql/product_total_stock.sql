SELECT product_id, total_stock FROM enriched
