SELECT h.product_id, h.category, h.price, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND s.product_id IS NOT NULL
                 AND NOT (h.category IS NOT DISTINCT FROM s.category AND h.price IS NOT DISTINCT FROM s.price)
            THEN TIMESTAMP '2026-04-01 00:00:00' ELSE h.valid_to END AS valid_to
FROM product_history h LEFT JOIN newest_product s ON h.product_id = s.product_id
UNION ALL
SELECT s.product_id, s.category, s.price, TIMESTAMP '2026-04-01 00:00:00' AS valid_from, NULL AS valid_to
FROM newest_product s
WHERE NOT EXISTS (
    SELECT 1 FROM product_history h
    WHERE h.valid_to IS NULL AND h.product_id = s.product_id
      AND h.category IS NOT DISTINCT FROM s.category AND h.price IS NOT DISTINCT FROM s.price)
