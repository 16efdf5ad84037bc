flagged AS (
  SELECT user_id, event_ms,
         CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
  FROM clean_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, record_ms, log_partition, log_offset)
)
SELECT e.user_id, count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
       make_timestamp(min(event_ms) * 1000) AS first_seen, make_timestamp(max(event_ms) * 1000) AS last_seen,
       (SELECT sum(s) FROM flagged f WHERE f.user_id = e.user_id) AS sessions
FROM clean_events e WHERE e.user_id IS NOT NULL GROUP BY e.user_id
