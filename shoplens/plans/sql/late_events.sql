flagged AS (
  SELECT product_id, event_ms,
         max(event_ms) OVER (ORDER BY record_ms, log_partition, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM valid_events
)
SELECT product_id, count(*) AS events, count(*) FILTER (WHERE seen - event_ms > 86100000) AS too_late,
       max(seen - event_ms) FILTER (WHERE seen - event_ms > 86100000) AS max_lateness_ms
FROM flagged GROUP BY product_id
