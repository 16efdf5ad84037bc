once AS (SELECT DISTINCT user_id, product_id, event_type, event_ms, value FROM clean_events WHERE user_id IS NOT NULL),
bought AS (
  SELECT *, lag(bought_ms) OVER (PARTITION BY user_id, product_id ORDER BY bought_ms) AS earlier_ms
  FROM (SELECT user_id, product_id, event_ms AS bought_ms, sum(value) AS revenue FROM once WHERE event_type = 'purchase' GROUP BY ALL)
)
SELECT b.user_id, b.product_id, make_timestamp(b.bought_ms * 1000) AS purchased_at, any_value(b.revenue) AS revenue,
       count(*) FILTER (WHERE l.event_type = 'view') AS views, count(*) FILTER (WHERE l.event_type = 'cart') AS carts,
       make_timestamp(min(l.event_ms) * 1000) AS first_touch, b.bought_ms - min(l.event_ms) AS time_to_purchase_ms
FROM bought b LEFT JOIN once l ON l.user_id = b.user_id AND l.product_id = b.product_id AND l.event_type <> 'purchase'
 AND l.event_ms <= b.bought_ms AND (b.earlier_ms IS NULL OR l.event_ms > b.earlier_ms)
GROUP BY b.user_id, b.product_id, b.bought_ms
