-- uses: stg newest_user
SELECT user_id, client_id, ip_address, device_category, os_browser, utm_source FROM newest_user
