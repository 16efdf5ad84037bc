SELECT s.product_id, s.window_start, s.window_end, r.rule_id, r.rule_name, r.metric, s.observed, r.threshold
FROM (SELECT product_id, window_start, window_end, 'view_count' AS metric, view_count::DOUBLE AS observed FROM stream_flagship
      UNION ALL SELECT product_id, window_start, window_end, 'unique_users', unique_users::DOUBLE FROM stream_flagship
      UNION ALL SELECT product_id, window_start, window_end, 'total_value', total_value FROM stream_flagship
      UNION ALL SELECT product_id, window_start, window_end, 'conversion_rate', conversion_rate FROM stream_flagship) s
JOIN alert_rules r ON r.metric = s.metric AND r.active
WHERE (r.comparison = '>' AND s.observed > r.threshold) OR (r.comparison = '>=' AND s.observed >= r.threshold)
   OR (r.comparison = '<' AND s.observed < r.threshold) OR (r.comparison = '<=' AND s.observed <= r.threshold)
