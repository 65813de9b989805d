SELECT session_id, user_id, utm_source
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS rn FROM stg) t
WHERE rn = 1
