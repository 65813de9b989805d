SELECT user_id, TRY_CAST(event_date AS DATE) AS event_date, COUNT(*) AS windows,
       CAST(SUM(CAST(total_revenue AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM revenue_minutes WHERE user_id IS NOT NULL GROUP BY 1, 2
