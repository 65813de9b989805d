-- uses: stg
SELECT c.column_name, p.event_id
FROM (SELECT * FROM stg WHERE event_name = 'purchase') p,
     (VALUES ('session_id'), ('event_id'), ('transaction_id'), ('product_id'), ('quantity'), ('event_name')) c(column_name)
WHERE (c.column_name = 'session_id' AND p.session_id IS NULL) OR (c.column_name = 'event_id' AND p.event_id IS NULL)
   OR (c.column_name = 'transaction_id' AND p.transaction_id IS NULL) OR (c.column_name = 'product_id' AND p.product_id IS NULL)
   OR (c.column_name = 'quantity' AND p.quantity IS NULL) OR (c.column_name = 'event_name' AND p.event_name IS NULL)
