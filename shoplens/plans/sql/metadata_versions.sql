SELECT record_key AS product_id, log_offset, name, category, base_price, record_time AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(record_time) OVER (PARTITION BY record_key ORDER BY log_offset) AS valid_to FROM meta_decoded)
WHERE NOT is_delete
