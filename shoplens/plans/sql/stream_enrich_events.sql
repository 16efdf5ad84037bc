versions AS (
  SELECT record_key AS product_id, name, category, base_price, is_delete, record_time AS vfrom,
         min(record_time) OVER (PARTITION BY record_key ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS vto
  FROM meta_decoded
)
SELECT e.log_partition, e.log_offset, e.product_id, e.user_id, e.event_type, make_timestamp(e.event_ms * 1000) AS event_time,
       e.value, v.name, v.category, v.base_price
FROM valid_events e LEFT JOIN versions v ON v.product_id = e.product_id AND NOT v.is_delete
  AND v.vfrom <= e.record_time AND (v.vto IS NULL OR v.vto > e.record_time)
