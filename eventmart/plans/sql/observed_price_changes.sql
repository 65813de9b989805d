-- uses: stg
SELECT product_id, event_id, changed_at, old_price, new_price FROM (
    SELECT product_id, event_id, event_time AS changed_at, price AS new_price,
           lag(price) OVER (PARTITION BY product_id ORDER BY event_time, event_id) AS old_price
    FROM stg WHERE product_id IS NOT NULL AND price IS NOT NULL) t
WHERE old_price IS NOT NULL AND old_price <> new_price
