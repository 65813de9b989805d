WITH staged AS (
    SELECT session_id, client_id, user_id, ip_address, device_category, os_browser, utm_source, event_id,
           make_timestamp(event_timestamp * 1000) AS event_time, event_name, page_url,
           NULLIF(product_id, '') AS product_id, NULLIF(category, '') AS category, price, quantity,
           cart_total, NULLIF(transaction_id, '') AS transaction_id,
           CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS event_date
    FROM shop_clicks
    WHERE user_id IS NOT NULL AND cart_total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC, kafka_ts DESC,
                                                              kafka_partition DESC, kafka_offset DESC) = 1
), busy AS (
    SELECT session_id, count(*) OVER (PARTITION BY session_id ORDER BY epoch_ms(event_time)
                                      RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS n
    FROM staged WHERE session_id IS NOT NULL
)
SELECT * FROM staged
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM busy WHERE n >= 60)
