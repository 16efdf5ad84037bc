SELECT m.category, e.window_start, e.window_start + 300000 AS window_end, count(*) AS view_count,
       count(DISTINCT e.user_id) AS unique_users, sum(e.value) AS total_value,
       count(DISTINCT e.user_id) / count(*) AS conversion_rate
FROM ev_hop e JOIN meta_latest m USING (product_id) GROUP BY m.category, e.window_start
