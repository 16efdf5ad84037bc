SELECT record_key AS product_id, log_offset, record_time AS changed_at, old_price, base_price AS new_price,
       CASE WHEN old_price <> 0 THEN (base_price - old_price) / old_price * 100 END AS change_pct
FROM (SELECT *, lag(base_price) OVER w AS old_price, lag(log_offset) OVER w AS prev_offset
      FROM meta_decoded WHERE NOT is_delete WINDOW w AS (PARTITION BY record_key ORDER BY log_offset))
WHERE prev_offset IS NOT NULL AND old_price IS DISTINCT FROM base_price
