-- uses: stg newest_product
SELECT product_id, category, price FROM newest_product
