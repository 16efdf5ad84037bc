SELECT product_id, minute_start, n AS events_in_minute,
       sum(n) OVER w AS cumulative_count, sum(v) OVER w AS cumulative_value
FROM (SELECT product_id, (event_ms // 60000) * 60000 AS minute_start, count(*) AS n, sum(value) AS v
      FROM valid_events GROUP BY ALL)
WINDOW w AS (PARTITION BY product_id ORDER BY minute_start ROWS UNBOUNDED PRECEDING)
