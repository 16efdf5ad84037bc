SELECT s.product_id, m.name, m.category, m.base_price, s.view_count, s.unique_users, s.total_value,
       s.unique_users / s.view_count AS conversion_rate, s.window_start, s.window_start + 300000 AS window_end
FROM (SELECT product_id, (event_ms // 300000) * 300000 AS window_start, count(*) AS view_count,
             count(DISTINCT user_id) AS unique_users, sum(value) AS total_value
      FROM ev_seen WHERE seen IS NULL OR (event_ms // 300000) * 300000 + 300000 > seen - 86100000 GROUP BY ALL) s
JOIN meta_latest m USING (product_id)
