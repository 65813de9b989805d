-- uses: stg session_first
SELECT s.session_id, f.user_id, f.utm_source AS source, MIN(s.event_time) AS first_time, MAX(s.event_time) AS last_time,
       (epoch_ms(MAX(s.event_time)) - epoch_ms(MIN(s.event_time))) / 1000.0 AS duration_s,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE s.event_name = 'view_item') AS views,
       COUNT(*) FILTER (WHERE s.event_name = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE s.event_name = 'purchase') AS purchases,
       CAST(CAST(MAX(s.cart_total) AS DECIMAL(28,2)) AS DOUBLE) AS max_cart
FROM stg s JOIN session_first f USING (session_id) GROUP BY s.session_id, f.user_id, f.utm_source
