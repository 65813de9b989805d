-- uses: stg
SELECT device_category, os_browser, COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM stg GROUP BY 1, 2
