SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, user_id, revenue
FROM (SELECT user_id, CAST(SUM(CAST(cart_total AS DECIMAL(28,2))) AS DOUBLE) AS revenue
      FROM clickstream WHERE user_id IS NOT NULL AND cart_total IS NOT NULL AND event_name = 'purchase'
      GROUP BY user_id) t
QUALIFY rank <= 100
