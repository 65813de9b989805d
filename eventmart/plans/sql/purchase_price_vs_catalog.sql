-- uses: stg
SELECT p.event_id, p.product_id, p.price AS event_price, COUNT(h.product_id) AS versions_matched,
       CASE WHEN COUNT(h.product_id) = 1 THEN MIN(h.price) END AS catalog_price
FROM (SELECT * FROM stg WHERE event_name = 'purchase' AND product_id IS NOT NULL) p
LEFT JOIN product_history h ON h.product_id = p.product_id AND h.valid_from <= p.event_time
      AND (h.valid_to IS NULL OR p.event_time < h.valid_to)
GROUP BY p.event_id, p.product_id, p.price
