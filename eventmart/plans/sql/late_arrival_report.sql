SELECT CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_ms(kafka_ts) - event_timestamp > 20000) AS late_20s,
       COUNT(*) FILTER (WHERE epoch_ms(kafka_ts) - event_timestamp > 3600000) AS late_1h,
       MAX(epoch_ms(kafka_ts) - event_timestamp) AS max_lateness_ms
FROM clickstream GROUP BY 1
