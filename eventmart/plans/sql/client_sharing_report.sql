-- uses: stg
SELECT client_id, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT session_id) AS sessions, COUNT(*) AS events
FROM stg WHERE client_id IS NOT NULL GROUP BY client_id HAVING COUNT(DISTINCT user_id) >= 2
