SELECT log_partition, log_offset, product_id AS key, record_key, coalesce(record_key = product_id, false) AS key_matches
FROM valid_events
