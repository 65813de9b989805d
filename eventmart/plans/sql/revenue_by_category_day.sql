-- uses: stg
SELECT event_date, category, COUNT(*) AS purchases, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS units,
       CAST(SUM(COALESCE(CAST(CAST(price AS DOUBLE) * quantity AS DECIMAL(28,2)), 0)) AS DOUBLE) AS item_value
FROM stg WHERE event_name = 'purchase' GROUP BY 1, 2
