-- uses: stg
SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS users
FROM (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS wk FROM stg WHERE user_id IS NOT NULL) w
JOIN (SELECT user_id, MIN(CAST(date_trunc('week', event_time) AS DATE)) AS cohort_week FROM stg
      WHERE user_id IS NOT NULL GROUP BY user_id) c USING (user_id)
GROUP BY 1, 2
