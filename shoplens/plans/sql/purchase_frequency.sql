SELECT user_id, count(*) AS purchase_count, min(event_ms) AS first_purchase, max(event_ms) AS last_purchase,
       CASE WHEN count(*) > 1 THEN (max(event_ms) - min(event_ms)) / (count(*) - 1) END AS mean_gap_ms
FROM clean_events WHERE user_id IS NOT NULL AND event_type = 'purchase' GROUP BY user_id
