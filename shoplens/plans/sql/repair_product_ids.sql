lost AS (
  SELECT product_id, trim(record_key, ' ' || chr(9) || chr(10) || chr(13)) AS sent_under
  FROM clean_events WHERE product_id NOT IN (SELECT product_id FROM meta_latest)
),
sent AS (SELECT product_id, sent_under, count(*) AS n FROM lost GROUP BY ALL),
totals AS (SELECT product_id, count(*) AS n FROM lost GROUP BY product_id)
SELECT s.product_id, s.sent_under AS right_id, t.n AS lost_events, s.n AS supporting_events
FROM sent s JOIN totals t USING (product_id) JOIN meta_latest m ON m.product_id = s.sent_under WHERE s.n * 2 > t.n
