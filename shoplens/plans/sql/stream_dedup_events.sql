seen AS (
  SELECT *, max(event_ms) OVER (ORDER BY record_ms, log_partition, log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid_events
),
kept AS (SELECT * FROM seen WHERE prior IS NULL OR prior - event_ms <= 600000)
SELECT product_id, user_id, event_type, make_timestamp(event_ms * 1000) AS event_time, value,
       arg_min(log_partition, (record_ms, log_partition, log_offset)) AS log_partition,
       arg_min(log_offset, (record_ms, log_partition, log_offset)) AS log_offset,
       arg_min(record_time, (record_ms, log_partition, log_offset)) AS record_time
FROM kept GROUP BY product_id, user_id, event_type, event_ms, value
