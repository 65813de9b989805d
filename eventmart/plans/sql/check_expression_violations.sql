-- uses: stg newest_product dim_products
SELECT product_id, valid_from, price FROM dim_products WHERE price < 0
