days AS (SELECT DISTINCT user_id, event_ms // 86400000 AS d FROM clean_events WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, d, min(d) OVER (PARTITION BY user_id) AS c FROM days)
SELECT DATE '1970-01-01' + c::INT AS cohort_day, (d - c)::INT AS day_number,
       (SELECT count(DISTINCT user_id) FROM cohorts x WHERE x.c = cohorts.c) AS cohort_users, count(*) AS active_users,
       count(*) / (SELECT count(DISTINCT user_id) FROM cohorts x WHERE x.c = cohorts.c) AS retention
FROM cohorts GROUP BY c, d
