SELECT product_id, window_start, window_start + 300000 AS window_end,
       arg_max(event_ms, (record_ms, log_partition, log_offset)) AS last_event_ms,
       arg_max(event_ms, (record_ms, log_partition, log_offset)) + 300000 AS last_event_end_ms
FROM ev_hop GROUP BY product_id, window_start
