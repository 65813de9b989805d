-- uses: stg session_first
SELECT f.utm_source AS source, COUNT(DISTINCT s.session_id) AS total_sessions,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'view_item') AS sessions_with_views,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'add_to_cart') AS sessions_with_cart,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'purchase') AS sessions_with_purchase
FROM stg s JOIN session_first f USING (session_id) GROUP BY f.utm_source
