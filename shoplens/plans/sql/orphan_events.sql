SELECT product_id, count(*) AS event_count, min(event_ms) AS first_event, max(event_ms) AS last_event
FROM valid_events e WHERE NOT EXISTS (SELECT 1 FROM meta_latest m WHERE m.product_id = e.product_id)
GROUP BY product_id
