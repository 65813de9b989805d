-- uses: stg
SELECT from_event, to_event, COUNT(*) AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_event) AS share
FROM (SELECT event_name AS from_event,
             COALESCE(lead(event_name) OVER (PARTITION BY session_id ORDER BY event_time, event_id), 'drop') AS to_event
      FROM stg) t
GROUP BY 1, 2
