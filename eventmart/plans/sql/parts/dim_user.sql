SELECT h.client_id, h.user_id, h.ip_address, h.device_category, h.os_browser, h.utm_source, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND s.user_id IS NOT NULL
                 AND NOT (h.client_id IS NOT DISTINCT FROM s.client_id AND h.ip_address IS NOT DISTINCT FROM s.ip_address
                          AND h.device_category IS NOT DISTINCT FROM s.device_category
                          AND h.os_browser IS NOT DISTINCT FROM s.os_browser AND h.utm_source IS NOT DISTINCT FROM s.utm_source)
            THEN TIMESTAMP '2026-04-01 00:00:00' ELSE h.valid_to END AS valid_to
FROM user_history h LEFT JOIN newest_user s ON h.user_id = s.user_id
UNION ALL
SELECT s.client_id, s.user_id, s.ip_address, s.device_category, s.os_browser, s.utm_source,
       TIMESTAMP '2026-04-01 00:00:00' AS valid_from, NULL AS valid_to
FROM newest_user s
WHERE NOT EXISTS (
    SELECT 1 FROM user_history h
    WHERE h.valid_to IS NULL AND h.user_id = s.user_id
      AND h.client_id IS NOT DISTINCT FROM s.client_id AND h.ip_address IS NOT DISTINCT FROM s.ip_address
      AND h.device_category IS NOT DISTINCT FROM s.device_category
      AND h.os_browser IS NOT DISTINCT FROM s.os_browser AND h.utm_source IS NOT DISTINCT FROM s.utm_source)
