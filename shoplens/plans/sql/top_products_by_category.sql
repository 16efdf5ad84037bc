SELECT category, day, rank, product_id, views FROM (
  SELECT m.category, v.day, v.product_id, v.views,
         row_number() OVER (PARTITION BY m.category, v.day ORDER BY v.views DESC, v.product_id) AS rank
  FROM (SELECT product_id, (DATE '1970-01-01' + (event_ms // 86400000)::INTEGER) AS day, count(*) AS views
        FROM clean_events WHERE event_type = 'view' GROUP BY ALL) v
  JOIN meta_latest m USING (product_id))
WHERE rank <= 5
