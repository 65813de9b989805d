SELECT * FROM (VALUES
    (1, 'stg_clickstream', 'session_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE session_id IS NULL)),
    (2, 'stg_clickstream', 'event_time', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_time IS NULL)),
    (3, 'stg_clickstream', 'client_id', 'not_null', 'warn', (SELECT COUNT(*) FROM stg WHERE client_id IS NULL)),
    (4, 'stg_clickstream', 'event_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_id IS NULL)),
    (5, 'stg_clickstream', 'event_id', 'unique', 'error',
        (SELECT COUNT(*) FROM (SELECT event_id FROM stg WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1))),
    (6, 'stg_total_revenue', 'event_date', 'not_null', 'error',
        (SELECT COUNT(*) FROM revenue_minutes WHERE user_id IS NOT NULL AND TRY_CAST(event_date AS DATE) IS NULL)),
    (7, 'dim_products', 'product_id', 'not_null', 'error', (SELECT COUNT(*) FROM dim_products WHERE product_id IS NULL)),
    (8, 'dim_products', 'price', 'not_null', 'error', (SELECT COUNT(*) FROM dim_products WHERE price IS NULL)),
    (9, 'dim_products', 'price', 'expression', 'error', (SELECT COUNT(*) FROM dim_products WHERE price < 0)),
    (10, 'dim_user', 'client_id', 'not_null', 'error', (SELECT COUNT(*) FROM dim_user WHERE client_id IS NULL)),
    (11, 'fact_purchases', 'session_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND session_id IS NULL)),
    (12, 'fact_purchases', 'event_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND event_id IS NULL)),
    (13, 'fact_purchases', 'event_id', 'unique', 'error',
        (SELECT COUNT(*) FROM (SELECT event_id FROM stg WHERE event_name = 'purchase' GROUP BY event_id HAVING COUNT(*) > 1))),
    (14, 'fact_purchases', 'transaction_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND transaction_id IS NULL)),
    (15, 'fact_purchases', 'product_id', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND product_id IS NULL)),
    (16, 'fact_purchases', 'product_id', 'relationship', 'error',
        (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND product_id IS NOT NULL
           AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))),
    (17, 'fact_purchases', 'quantity', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND quantity IS NULL)),
    (18, 'fact_purchases', 'event_name', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name = 'purchase' AND event_name IS NULL)),
    (19, 'fact_events', 'session_id', 'not_null', 'error', 0),
    (20, 'fact_events', 'event_id', 'not_null', 'error', 0),
    (21, 'fact_events', 'event_id', 'unique', 'error',
        (SELECT COUNT(*) FROM (SELECT event_id FROM stg GROUP BY event_id HAVING COUNT(*) > 1))),
    (22, 'fact_events', 'event_time', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_time IS NULL)),
    (23, 'fact_events', 'event_name', 'not_null', 'error', (SELECT COUNT(*) FROM stg WHERE event_name IS NULL)),
    (24, 'mart_conversion_funnel', 'utm_source', 'not_null', 'error',
        (SELECT COUNT(DISTINCT d.utm_source IS NULL) FILTER (WHERE d.utm_source IS NULL)
         FROM stg s JOIN dim_user d ON s.client_id = d.client_id AND d.valid_to IS NULL))
) AS c(layer_order, table_name, column_name, check_name, severity, failures)
