counts AS (SELECT product_id, event_ms // 3600000 AS h, count(*) AS n FROM valid_events GROUP BY ALL),
span AS (SELECT min(h) AS first, max(h) AS latest FROM counts),
grid AS (SELECT product_id, h FROM (SELECT DISTINCT product_id FROM counts), (SELECT unnest(range(first, latest + 1)) AS h FROM span)),
filled AS (SELECT product_id, h, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (product_id, h)),
judged AS (
  SELECT *, avg(n) OVER w AS mean, stddev_pop(n) OVER w AS deviation
  FROM filled WINDOW w AS (PARTITION BY product_id ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT product_id, make_timestamp(h * 3600000000) AS hour_start, n AS events, mean AS baseline_mean, deviation AS baseline_stddev,
       CASE WHEN n > mean THEN 'surge' ELSE 'drop' END AS direction
FROM judged, span WHERE h >= first + 24 AND abs(n - mean) > 3 * deviation AND abs(n - mean) >= 10
