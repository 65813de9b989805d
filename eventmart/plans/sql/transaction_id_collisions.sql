-- uses: stg
SELECT transaction_id, COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users
FROM stg WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
GROUP BY transaction_id HAVING COUNT(DISTINCT event_id) > 1
