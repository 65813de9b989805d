-- uses: stg newest_user dim_user
SELECT event_name, COUNT(*) AS events, COUNT(DISTINCT session_id) AS sessions FROM stg s
WHERE s.client_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_user d WHERE d.valid_to IS NULL AND d.client_id = s.client_id)
GROUP BY event_name
