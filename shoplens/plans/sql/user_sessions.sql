flagged AS (
  SELECT user_id, event_ms,
         CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
  FROM clean_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, record_ms, log_partition, log_offset)
),
numbered AS (
  SELECT user_id, event_ms, sum(s) OVER (PARTITION BY user_id ORDER BY event_ms, s DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
)
SELECT user_id, min(event_ms) AS session_start, max(event_ms) AS session_end, count(*) AS event_count,
       max(event_ms) - min(event_ms) AS duration_ms
FROM numbered GROUP BY user_id, sid
