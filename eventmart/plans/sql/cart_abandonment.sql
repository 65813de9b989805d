-- uses: stg
SELECT session_date, COUNT(*) AS cart_sessions, COUNT(*) FILTER (WHERE NOT bought) AS abandoned,
       COUNT(*) FILTER (WHERE NOT bought) / COUNT(*)::DOUBLE AS abandon_rate,
       CAST(COALESCE(SUM(max_cart) FILTER (WHERE NOT bought), 0) AS DOUBLE) AS abandoned_value
FROM (SELECT session_id, CAST(MIN(event_time) AS DATE) AS session_date,
             bool_or(event_name = 'add_to_cart') AS carted, bool_or(event_name = 'purchase') AS bought,
             CAST(MAX(cart_total) AS DECIMAL(28,2)) AS max_cart
      FROM stg GROUP BY session_id) s
WHERE carted GROUP BY session_date
