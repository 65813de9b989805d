-- uses: stg
SELECT COALESCE(s.window_start, f.window_start) AS window_start, COALESCE(s.user_id, f.user_id) AS user_id,
       CAST(s.amount AS DOUBLE) AS stream_revenue, CAST(f.amount AS DOUBLE) AS fact_revenue,
       CAST(COALESCE(s.amount, 0) - COALESCE(f.amount, 0) AS DOUBLE) AS difference
FROM (SELECT make_timestamp((event_timestamp // 60000) * 60000000) AS window_start, user_id,
             SUM(CAST(cart_total AS DECIMAL(28,2))) AS amount
      FROM clickstream WHERE user_id IS NOT NULL AND cart_total IS NOT NULL AND event_name = 'purchase'
      GROUP BY 1, 2) s
FULL OUTER JOIN (SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000000) AS window_start, user_id,
                        SUM(CAST(cart_total AS DECIMAL(28,2))) AS amount
                 FROM stg WHERE event_name = 'purchase' GROUP BY 1, 2) f
  ON s.window_start = f.window_start AND s.user_id = f.user_id
WHERE s.amount IS DISTINCT FROM f.amount
