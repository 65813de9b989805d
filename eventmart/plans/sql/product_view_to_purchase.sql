-- uses: stg
SELECT product_id,
       COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'view_item') AS viewing_sessions,
       COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'purchase') AS purchasing_sessions,
       CASE WHEN COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'view_item') > 0
            THEN COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'purchase')::DOUBLE
                 / COUNT(DISTINCT session_id) FILTER (WHERE event_name = 'view_item') END AS rate
FROM stg WHERE product_id IS NOT NULL AND event_name IN ('view_item', 'purchase') GROUP BY product_id
