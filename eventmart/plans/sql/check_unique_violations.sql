SELECT event_id, COUNT(*) AS copies FROM clickstream
WHERE user_id IS NOT NULL AND cart_total IS NOT NULL AND event_id IS NOT NULL
GROUP BY event_id HAVING COUNT(*) > 1
