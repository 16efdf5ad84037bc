changes AS (
  SELECT record_key AS product_id, log_offset, record_time AS changed_at, old_price, base_price AS new_price
  FROM (SELECT *, lag(base_price) OVER w AS old_price, lag(log_offset) OVER w AS prev_offset
        FROM meta_decoded WHERE NOT is_delete WINDOW w AS (PARTITION BY record_key ORDER BY log_offset))
  WHERE prev_offset IS NOT NULL AND old_price IS DISTINCT FROM base_price
),
near AS (
  SELECT c.*, e.event_type, e.value, e.event_ms >= epoch_ms(c.changed_at) AS later
  FROM changes c LEFT JOIN clean_events e ON e.product_id = c.product_id
   AND e.event_ms >= epoch_ms(c.changed_at) - 86400000 AND e.event_ms < epoch_ms(c.changed_at) + 86400000
)
SELECT product_id, log_offset, changed_at, old_price, new_price,
       count(*) FILTER (WHERE event_type = 'view' AND NOT later) AS views_before, count(*) FILTER (WHERE event_type = 'view' AND later) AS views_after,
       count(*) FILTER (WHERE event_type = 'purchase' AND NOT later) AS purchases_before,
       count(*) FILTER (WHERE event_type = 'purchase' AND later) AS purchases_after,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase' AND NOT later), 0.0) AS revenue_before,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase' AND later), 0.0) AS revenue_after
FROM near GROUP BY ALL
