SELECT log_offset, record_key, is_delete, product_id, name, category, base_price FROM meta_decoded
