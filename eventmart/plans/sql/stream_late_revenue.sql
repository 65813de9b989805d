WITH arrived AS (
  SELECT *, max(event_timestamp) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS reached,
    max(event_timestamp) OVER () - 20000 AS finally, event_timestamp - event_timestamp % 60000 AS start_ms
  FROM clickstream),
purchases AS (
  SELECT start_ms, user_id, CAST(cart_total AS DECIMAL(18,2)) AS amount,
    CASE WHEN reached >= start_ms + 60000 THEN 'late' WHEN finally >= start_ms + 60000 THEN 'closed' ELSE 'open' END AS part
  FROM arrived
  WHERE event_name = 'purchase' AND user_id IS NOT NULL AND cart_total IS NOT NULL)
SELECT make_timestamp(start_ms * 1000) AS window_start, user_id,
  CAST(coalesce(sum(amount) FILTER (part = 'closed'), 0) AS DOUBLE) AS closed_revenue,
  CAST(coalesce(sum(amount) FILTER (part = 'open'), 0) AS DOUBLE) AS open_revenue,
  CAST(coalesce(sum(amount) FILTER (part = 'late'), 0) AS DOUBLE) AS late_revenue,
  CAST(make_timestamp(start_ms * 1000) AS DATE) AS event_date
FROM purchases
GROUP BY start_ms, user_id
