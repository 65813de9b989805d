-- uses: stg
SELECT event_id, session_id, event_time,
       CAST(SUM(CASE WHEN event_name = 'add_to_cart'
                     THEN COALESCE(CAST(CAST(price AS DOUBLE) * quantity AS DECIMAL(28,2)), 0) ELSE 0 END)
            OVER (PARTITION BY session_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_cart
FROM stg
