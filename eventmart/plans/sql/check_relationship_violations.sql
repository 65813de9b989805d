-- uses: stg
SELECT event_id, product_id FROM stg
WHERE event_name = 'purchase' AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_history WHERE product_id IS NOT NULL)
