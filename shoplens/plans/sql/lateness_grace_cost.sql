judged AS (
  SELECT g.minutes, e.product_id, e.log_partition, e.log_offset, (e.event_ms // 60000 - r.i) * 60000 AS window_start,
         coalesce((e.event_ms // 60000 - r.i) * 60000 + 300000 <= e.seen - g.minutes * 60000, false) AS dropped
  FROM ev_seen e, range(5) r(i), (VALUES (1), (5), (15), (60), (360), (1435)) g(minutes)
),
per_event AS (SELECT minutes, count(*) FILTER (WHERE dropped) AS pairs, bool_and(dropped) AS lost FROM judged GROUP BY minutes, log_partition, log_offset),
per_window AS (SELECT minutes, bool_or(dropped) AS affected, bool_and(dropped) AS missing FROM judged GROUP BY minutes, product_id, window_start)
SELECT e.minutes AS grace_minutes, e.dropped_pairs, e.lost_events, w.affected_windows, w.missing_windows
FROM (SELECT minutes, sum(pairs)::BIGINT AS dropped_pairs, count(*) FILTER (WHERE lost) AS lost_events FROM per_event GROUP BY minutes) e
JOIN (SELECT minutes, count(*) FILTER (WHERE affected) AS affected_windows, count(*) FILTER (WHERE missing) AS missing_windows
      FROM per_window GROUP BY minutes) w USING (minutes)
