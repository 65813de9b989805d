SELECT event_date, COUNT(*) AS rows, CAST(DATE '2026-04-10' - event_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-04-10' - event_date >= 750 THEN 'expired' WHEN DATE '2026-04-10' - event_date >= 90 THEN 'archive'
            WHEN DATE '2026-04-10' - event_date >= 30 THEN 'infrequent' ELSE 'standard' END AS storage_class
FROM (SELECT CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_date FROM clickstream
      WHERE user_id IS NOT NULL AND cart_total IS NOT NULL) t GROUP BY event_date
