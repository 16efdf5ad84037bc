SELECT log_partition, log_offset, record_time, product_id, user_id, event_type,
       make_timestamp(event_ms * 1000) AS event_time, value
FROM valid_events
