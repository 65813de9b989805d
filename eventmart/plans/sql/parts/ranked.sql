SELECT session_id, event_name, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS pos FROM stg
