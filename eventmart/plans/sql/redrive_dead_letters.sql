-- uses: stg
, dead AS (
    SELECT * FROM clickstream
    WHERE (user_id IS NULL OR cart_total IS NULL)
      AND event_id NOT IN (SELECT event_id FROM clickstream WHERE user_id IS NOT NULL AND cart_total IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC, kafka_ts DESC,
                                                              kafka_partition DESC, kafka_offset DESC) = 1
), users AS (
    SELECT session_id, min(user_id) AS known FROM stg WHERE user_id <> '' GROUP BY session_id HAVING count(DISTINCT user_id) = 1
), carts AS (
    SELECT event_id, SUM(CASE WHEN event_name = 'add_to_cart'
                              THEN COALESCE(CAST(CAST(price AS DOUBLE) * quantity AS DECIMAL(28,2)), 0) ELSE 0 END)
                     OVER (PARTITION BY session_id ORDER BY event_time, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cart
    FROM (SELECT session_id, event_id, event_time, event_name, price, quantity FROM stg
          UNION ALL
          SELECT session_id, event_id, make_timestamp(event_timestamp * 1000), event_name, price, quantity
          FROM dead WHERE session_id IS NOT NULL)
), judged AS (
    SELECT dead.*, known, cart, dead.session_id IS NOT NULL AND COALESCE(user_id, known) IS NOT NULL AS repaired
    FROM dead LEFT JOIN users USING (session_id) LEFT JOIN carts USING (event_id)
)
SELECT event_id, session_id, CASE WHEN repaired THEN COALESCE(user_id, known) ELSE user_id END AS user_id,
       CASE WHEN repaired THEN COALESCE(cart_total, CAST(CAST(cart AS DOUBLE) AS FLOAT)) ELSE cart_total END AS cart_total, repaired
FROM judged
