SELECT product_id, window_start, count(*) AS exact_unique_users, sum(n)::BIGINT AS low,
       sum(n * (n + 1) // 2)::BIGINT AS high
FROM (SELECT product_id, user_id, window_start, count(*) AS n FROM ev_hop WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY product_id, window_start
