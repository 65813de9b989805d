-- uses: stg
SELECT user_id, MIN(event_time) AS first_seen, MIN(event_time) FILTER (WHERE event_name = 'purchase') AS first_purchase,
       (epoch_ms(MIN(event_time) FILTER (WHERE event_name = 'purchase')) - epoch_ms(MIN(event_time))) / 1000.0 AS seconds_to_purchase
FROM stg WHERE user_id IS NOT NULL GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE event_name = 'purchase') > 0
