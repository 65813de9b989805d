-- uses: stg
SELECT event_date, COUNT(DISTINCT user_id) AS active_users, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events
FROM stg GROUP BY event_date
