SELECT product_id, count(*) AS cumulative_count, sum(value) AS cumulative_value,
       make_timestamp(max(event_ms) * 1000) AS last_event_time
FROM valid_events GROUP BY product_id
