-- uses: stg
SELECT user_id, COUNT(DISTINCT session_id) AS purchase_sessions, COUNT(*) AS purchases
FROM stg WHERE event_name = 'purchase' AND user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(DISTINCT session_id) >= 2
