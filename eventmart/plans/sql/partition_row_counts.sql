SELECT CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_date,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND cart_total IS NOT NULL) AS valid_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL OR cart_total IS NULL) AS dead_letters
FROM clickstream GROUP BY 1
