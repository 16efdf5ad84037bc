SELECT product_id, user_id, event_type, make_timestamp(event_ms * 1000) AS event_time, value,
       arg_min(log_partition, (record_ms, log_partition, log_offset)) AS log_partition,
       arg_min(log_offset, (record_ms, log_partition, log_offset)) AS log_offset,
       arg_min(record_time, (record_ms, log_partition, log_offset)) AS record_time,
       count(*) AS copies
FROM valid_events GROUP BY product_id, user_id, event_type, event_ms, value
