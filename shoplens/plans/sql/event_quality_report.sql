rows_h AS (
  SELECT epoch_ms(record_time) // 3600000 AS h, count(*) AS rows FROM event_log GROUP BY 1
),
rec_h AS (
  SELECT record_ms // 3600000 AS h, count(*) AS records,
         count(*) FILTER (WHERE reject_reason IS NULL) AS clean, count(reject_reason) AS rejected,
         count(*) FILTER (WHERE reject_reason = 'unparseable') AS unparseable,
         count(*) FILTER (WHERE reject_reason = 'unknown_field') AS unknown_field,
         count(*) FILTER (WHERE reject_reason = 'bad_value') AS bad_value,
         count(*) FILTER (WHERE reject_reason = 'missing_product') AS missing_product,
         count(*) FILTER (WHERE reject_reason = 'unknown_type') AS unknown_type
  FROM ev_standard GROUP BY 1
),
valid_h AS (
  SELECT record_ms // 3600000 AS h,
         count(*) FILTER (WHERE seen - event_ms > 86100000) AS too_late,
         count(*) FILTER (WHERE record_key IS NULL OR record_key <> product_id) AS key_mismatch
  FROM (SELECT *, max(event_ms) OVER (ORDER BY record_ms, log_partition, log_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM valid_events)
  GROUP BY 1
)
SELECT make_timestamp(r.h * 3600000000) AS hour_start, r.rows, c.records, c.clean, c.rejected, c.unparseable,
       c.unknown_field, c.bad_value, c.missing_product, c.unknown_type,
       coalesce(v.too_late, 0) AS too_late, coalesce(v.key_mismatch, 0) AS key_mismatch
FROM rows_h r JOIN rec_h c USING (h) LEFT JOIN valid_h v USING (h)
