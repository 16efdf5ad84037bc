versions AS (
  SELECT record_key AS product_id, name, category, base_price, epoch_ms(record_time) AS vfrom,
         epoch_ms(lead(record_time) OVER (PARTITION BY record_key ORDER BY log_offset)) AS vto, is_delete
  FROM meta_decoded
)
SELECT s.product_id, v.name, v.category, v.base_price, s.view_count, s.unique_users, s.total_value,
       s.conversion_rate, s.window_start, s.window_end
FROM stats_all s JOIN versions v ON v.product_id = s.product_id AND NOT v.is_delete
 AND v.vfrom < s.window_end AND (v.vto IS NULL OR v.vto >= s.window_end)
