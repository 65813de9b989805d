SELECT user_id, client_id, ip_address, device_category, os_browser, utm_source
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) AS rn
      FROM stg WHERE user_id IS NOT NULL) t
WHERE rn = 1
