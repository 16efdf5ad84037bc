SELECT product_id, user_id, window_start, window_start + 300000 AS window_end, count(*) AS event_count
FROM ev_hop WHERE user_id IS NOT NULL GROUP BY product_id, user_id, window_start
