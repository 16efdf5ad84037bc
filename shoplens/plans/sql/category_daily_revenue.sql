SELECT m.category, (DATE '1970-01-01' + (e.event_ms // 86400000)::INTEGER) AS day, count(*) AS purchases,
       sum(e.value) AS revenue, count(DISTINCT e.user_id) AS buyers
FROM clean_events e JOIN meta_latest m USING (product_id)
WHERE e.event_type = 'purchase'
GROUP BY ALL
