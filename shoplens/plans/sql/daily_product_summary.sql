SELECT product_id, (DATE '1970-01-01' + (event_ms // 86400000)::INTEGER) AS day,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue, count(DISTINCT user_id) AS users
FROM clean_events GROUP BY ALL
