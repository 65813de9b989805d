SELECT product_id, category, price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, event_id DESC) AS rn
      FROM stg WHERE product_id IS NOT NULL) t
WHERE rn = 1
