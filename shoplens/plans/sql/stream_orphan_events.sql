versions AS (
  SELECT record_key AS product_id, is_delete, record_time AS vfrom,
         min(record_time) OVER (PARTITION BY record_key ORDER BY log_offset ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS vto
  FROM meta_decoded
)
SELECT e.product_id, count(*) AS orphan_events, max(e.record_time) AS last_arrival
FROM valid_events e
WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.product_id = e.product_id AND NOT v.is_delete
                  AND v.vfrom <= e.record_time AND (v.vto IS NULL OR v.vto > e.record_time))
GROUP BY e.product_id
