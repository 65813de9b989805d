-- uses: stg newest_user dim_user
SELECT f.first_source, c.current_source, COUNT(*) AS users
FROM (SELECT user_id, utm_source AS first_source FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS rn FROM stg WHERE user_id IS NOT NULL) t
      WHERE rn = 1) f
JOIN (SELECT user_id, MIN(utm_source) AS current_source FROM dim_user WHERE valid_to IS NULL
      GROUP BY user_id HAVING COUNT(*) = 1) c USING (user_id)
GROUP BY 1, 2
