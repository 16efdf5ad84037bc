SELECT product_id, coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0.0) / count(DISTINCT user_id) END AS revenue_per_user
FROM clean_events GROUP BY product_id
