-- uses: stg
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank, product_id, purchases
FROM (SELECT product_id, COUNT(*) AS purchases FROM stg
      WHERE event_name = 'purchase' AND product_id IS NOT NULL GROUP BY product_id) t
QUALIFY rank <= 20
