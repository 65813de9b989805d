WITH windows AS (
    SELECT make_timestamp((event_timestamp // 60000) * 60000000) AS window_start, CAST(cart_total AS DECIMAL(28,2)) AS amount
    FROM clickstream WHERE user_id IS NOT NULL AND cart_total IS NOT NULL AND event_name = 'purchase'),
hourly AS (SELECT date_trunc('hour', window_start) AS hour, SUM(amount) AS revenue FROM windows GROUP BY 1),
grid AS (SELECT unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM hourly),
filled AS (SELECT g.hour, CAST(COALESCE(h.revenue, 0) AS DOUBLE) AS revenue FROM grid g LEFT JOIN hourly h USING (hour)),
stats AS (SELECT hour, revenue,
                 COUNT(*) OVER w AS n, AVG(revenue) OVER w AS mean_24h, STDDEV_POP(revenue) OVER w AS sd_24h
          FROM filled WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT hour, revenue, mean_24h, sd_24h FROM stats
WHERE n = 24 AND sd_24h > 0 AND ABS(revenue - mean_24h) > 3 * sd_24h
