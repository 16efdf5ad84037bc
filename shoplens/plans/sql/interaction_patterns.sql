SELECT prev AS from_type, event_type AS to_type, count(*) AS pairs
FROM (SELECT event_type, lag(event_type) OVER (PARTITION BY user_id ORDER BY event_ms, record_ms, log_partition, log_offset) AS prev
      FROM clean_events WHERE user_id IS NOT NULL)
WHERE prev IS NOT NULL GROUP BY ALL
