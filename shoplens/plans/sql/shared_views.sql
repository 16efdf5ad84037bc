-- Raw event records with the payload parsed when it is one JSON object.
ev_raw AS (
  SELECT log_partition, log_offset, record_time, record_key, payload,
         epoch_ms(record_time) AS record_ms,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS obj
  FROM event_log
),
ev_fields AS (
  SELECT *,
    json_type(obj, '$.productId') AS k_pid, json_type(obj, '$.userId') AS k_uid,
    json_type(obj, '$.eventType') AS k_type, json_type(obj, '$.timestamp') AS k_ts,
    json_type(obj, '$.value') AS k_val,
    obj->>'$.productId' AS t_pid, obj->>'$.userId' AS t_uid, obj->>'$.eventType' AS t_type,
    obj->>'$.timestamp' AS t_ts, obj->>'$.value' AS t_val,
    list_has_all(['productId', 'userId', 'eventType', 'timestamp', 'value'], json_keys(obj)) AS known_keys
  FROM ev_raw
),
ev_typed AS (
  SELECT *,
    CASE WHEN k_pid IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN t_pid END AS product_id,
    CASE WHEN k_uid = 'VARCHAR' THEN t_uid END AS user_id,
    CASE WHEN k_type = 'VARCHAR' THEN t_type END AS event_type,
    CASE WHEN obj IS NOT NULL AND k_ts IS NULL THEN record_ms
         WHEN k_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(TRY_CAST(t_ts AS DOUBLE) AS BIGINT)
         WHEN k_ts = 'VARCHAR' THEN COALESCE(TRY_CAST(t_ts AS BIGINT), TRY_CAST(TRY_CAST(t_ts AS DOUBLE) AS BIGINT))
    END AS event_ms,
    CASE WHEN obj IS NOT NULL AND k_val IS NULL THEN 0.0
         WHEN k_val IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(t_val AS DOUBLE)
    END AS value
  FROM ev_fields
),
ev_decoded AS (
  SELECT *,
    CASE WHEN obj IS NULL
           OR NOT coalesce(k_pid IS NULL OR k_pid IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
           OR NOT coalesce(k_uid IS NULL OR k_uid IN ('NULL', 'VARCHAR'), false)
           OR NOT coalesce(k_type IS NULL OR k_type IN ('NULL', 'VARCHAR'), false)
           OR (k_ts IS NOT NULL AND event_ms IS NULL) THEN 'unparseable'
         WHEN NOT known_keys THEN 'unknown_field'
         WHEN k_val IS NOT NULL AND value IS NULL THEN 'bad_value'
         WHEN k_pid IS NULL OR k_pid = 'NULL' THEN 'missing_product'
    END AS decode_error
  FROM ev_typed
),
-- Valid events, one row per record.
valid_events AS (
  SELECT DISTINCT log_partition, log_offset, record_time, record_ms, record_key, product_id, user_id,
         event_type, event_ms, value
  FROM ev_decoded WHERE decode_error IS NULL
),
-- Standardized records with their reject reason, one row per record.
ev_standard AS (
  SELECT DISTINCT log_partition, log_offset, record_time, record_ms, record_key, payload,
    NULLIF(trim(product_id, ' ' || chr(9) || chr(10) || chr(13)), '') AS product_id,
    NULLIF(trim(user_id, ' ' || chr(9) || chr(10) || chr(13)), '') AS user_id,
    lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) AS event_type,
    event_ms, value,
    CASE WHEN decode_error IN ('unparseable', 'unknown_field', 'bad_value') THEN decode_error
         WHEN NULLIF(trim(product_id, ' ' || chr(9) || chr(10) || chr(13)), '') IS NULL THEN 'missing_product'
         WHEN coalesce(lower(trim(event_type, ' ' || chr(9) || chr(10) || chr(13))) NOT IN ('view', 'cart', 'purchase'), true) THEN 'unknown_type'
    END AS reject_reason
  FROM ev_decoded
),
clean_events AS (
  SELECT * FROM ev_standard WHERE reject_reason IS NULL
),
-- Metadata changelog, typed.
meta_decoded AS (
  SELECT log_offset, record_time, record_key, payload IS NULL AS is_delete,
    CASE WHEN json_type(payload, '$.productId') = 'VARCHAR' THEN payload->>'$.productId' END AS product_id,
    CASE WHEN json_type(payload, '$.name') = 'VARCHAR' THEN payload->>'$.name' END AS name,
    CASE WHEN json_type(payload, '$.category') = 'VARCHAR' THEN payload->>'$.category' END AS category,
    CASE WHEN json_type(payload, '$.basePrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
         THEN TRY_CAST(payload->>'$.basePrice' AS DOUBLE) END AS base_price
  FROM metadata_log
),
meta_latest AS (
  SELECT record_key AS product_id, name, category, base_price, log_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) AS rn FROM meta_decoded)
  WHERE rn = 1 AND NOT is_delete
),
-- Hopping windows: five 5-minute windows starting each minute.
ev_hop AS (
  SELECT e.*, (e.event_ms // 60000 - r.i) * 60000 AS window_start
  FROM valid_events e, range(5) r(i)
),
stats_all AS (
  SELECT product_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_users,
         sum(value) AS total_value, count(DISTINCT user_id) / count(*) AS conversion_rate,
         window_start, window_start + 300000 AS window_end
  FROM ev_hop GROUP BY product_id, window_start
),
-- Valid events with the latest event time that had arrived before, and their windows that had not ended 1435 minutes before it.
ev_seen AS (
  SELECT *, max(event_ms) OVER (ORDER BY record_time, log_partition, log_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM valid_events
),
ev_on_time AS (
  SELECT e.*, (e.event_ms // 60000 - r.i) * 60000 AS window_start
  FROM ev_seen e, range(5) r(i)
  WHERE e.seen IS NULL OR (e.event_ms // 60000 - r.i) * 60000 + 300000 > e.seen - 86100000
),
stream_flagship AS (
  SELECT s.product_id, m.name, m.category, m.base_price, s.view_count, s.unique_users, s.total_value,
         s.unique_users / s.view_count AS conversion_rate, s.window_start, s.window_start + 300000 AS window_end
  FROM (SELECT product_id, window_start, count(*) AS view_count, count(DISTINCT user_id) AS unique_users, sum(value) AS total_value
        FROM ev_on_time GROUP BY product_id, window_start) s
  JOIN meta_latest m USING (product_id)
),
flagship AS (
  SELECT s.product_id, m.name, m.category, m.base_price, s.view_count, s.unique_users, s.total_value,
         s.conversion_rate, s.window_start, s.window_end
  FROM stats_all s JOIN meta_latest m USING (product_id)
)
,
-- Catalog enrichment.
price_one AS (
  SELECT product_id, any_value(amount) AS price, any_value(currency) AS currency FROM product_prices GROUP BY product_id
),
stock_latest AS (
  SELECT product_id, warehouse_id, quantity, stock_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY stock_seq DESC) AS rn
    FROM stock_levels WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL) WHERE rn = 1
),
enriched AS (
  SELECT c.product_id, c.name, c.category, c.description, p.price, p.currency,
         (SELECT coalesce(sum(s.quantity::BIGINT), 0) FROM stock_latest s WHERE s.product_id = c.product_id) AS total_stock
  FROM catalog_products c LEFT JOIN price_one p USING (product_id)
)
