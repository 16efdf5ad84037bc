SELECT window_start, rank, product_id, view_count, prev_view_count, gain FROM (
  SELECT a.window_start, a.product_id, a.view_count, coalesce(b.view_count, 0) AS prev_view_count,
         a.view_count - coalesce(b.view_count, 0) AS gain,
         row_number() OVER (PARTITION BY a.window_start ORDER BY a.view_count - coalesce(b.view_count, 0) DESC, a.product_id) AS rank
  FROM flagship a LEFT JOIN flagship b ON a.product_id = b.product_id AND b.window_start = a.window_start - 60000)
WHERE rank <= 10
