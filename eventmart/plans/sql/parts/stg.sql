SELECT session_id, client_id, user_id, ip_address, device_category, os_browser, utm_source, event_id,
       make_timestamp(event_timestamp * 1000) AS event_time, event_name, page_url,
       NULLIF(product_id, '') AS product_id, NULLIF(category, '') AS category, price, quantity,
       cart_total, NULLIF(transaction_id, '') AS transaction_id,
       CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY event_timestamp DESC, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
    FROM clickstream
    WHERE user_id IS NOT NULL AND cart_total IS NOT NULL
) copies
WHERE rn = 1 AND session_id IS NOT NULL
