-- uses: stg newest_user dim_user
SELECT d.utm_source, COUNT(DISTINCT s.session_id) AS total_sessions,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'view_item') AS sessions_with_views,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'add_to_cart') AS sessions_with_cart,
       COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'purchase') AS sessions_with_purchase
FROM stg s JOIN dim_user d ON s.client_id = d.client_id AND d.valid_to IS NULL
GROUP BY d.utm_source
