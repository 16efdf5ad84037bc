SELECT product_id, count(first_view) AS viewers, count(*) FILTER (WHERE last_purchase >= first_view) AS converters,
       count(*) FILTER (WHERE last_purchase >= first_view) / count(first_view) AS purchase_rate
FROM (SELECT product_id, user_id, min(event_ms) FILTER (WHERE event_type = 'view') AS first_view,
             max(event_ms) FILTER (WHERE event_type = 'purchase') AS last_purchase
      FROM clean_events WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY product_id HAVING count(first_view) > 0
