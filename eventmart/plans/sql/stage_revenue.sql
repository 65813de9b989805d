SELECT window_start, window_end, user_id, total_revenue, TRY_CAST(event_date AS DATE) AS event_date
FROM revenue_minutes WHERE user_id IS NOT NULL
