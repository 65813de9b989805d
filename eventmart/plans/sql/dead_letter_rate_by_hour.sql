SELECT make_timestamp((event_timestamp // 3600000) * 3600000000) AS hour, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE user_id IS NULL OR cart_total IS NULL) AS dead_letters,
       COUNT(*) FILTER (WHERE user_id IS NULL OR cart_total IS NULL) / COUNT(*)::DOUBLE AS rate
FROM clickstream GROUP BY 1
