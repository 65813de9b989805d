SELECT CAST(make_timestamp(first_ms * 1000) AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE n > 1) AS redelivered_events, CAST(SUM(n - 1) AS BIGINT) AS extra_copies
FROM (SELECT event_id, COUNT(*) AS n, MIN(event_timestamp) AS first_ms FROM clickstream GROUP BY event_id) t
GROUP BY 1
