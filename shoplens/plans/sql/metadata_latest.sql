SELECT product_id, name, category, base_price, log_offset FROM meta_latest
