SELECT product_id, ws AS window_start, ws + 300000 AS window_end
FROM (SELECT product_id, min(window_start) AS lo, max(window_start) AS hi FROM stats_all GROUP BY product_id) b,
     range(b.lo + 60000, b.hi, 60000) r(ws)
WHERE NOT EXISTS (SELECT 1 FROM stats_all s WHERE s.product_id = b.product_id AND s.window_start = r.ws)
