SELECT make_timestamp((event_timestamp // 60000) * 60000000) AS window_start,
       make_timestamp((event_timestamp // 60000) * 60000000 + 60000000) AS window_end,
       user_id, CAST(SUM(CAST(cart_total AS DECIMAL(28,2))) AS DOUBLE) AS total_revenue,
       CAST(make_timestamp((event_timestamp // 60000) * 60000000) AS DATE) AS event_date
FROM clickstream
WHERE user_id IS NOT NULL AND cart_total IS NOT NULL AND event_name = 'purchase'
GROUP BY 1, 2, 3, 5
