SELECT e.log_partition, e.log_offset, e.product_id, e.user_id, e.event_type, make_timestamp(e.event_ms * 1000) AS event_time,
       e.value, m.name, m.category, m.base_price
FROM valid_events e LEFT JOIN meta_latest m USING (product_id)
