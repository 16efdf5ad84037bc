SELECT product_id, count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'view') > 0 THEN
         count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') / count(DISTINCT user_id) FILTER (WHERE event_type = 'view') END AS cart_rate,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') > 0 THEN
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') / count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') END AS buy_rate
FROM clean_events WHERE user_id IS NOT NULL GROUP BY product_id
