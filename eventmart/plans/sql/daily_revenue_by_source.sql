-- uses: stg session_first
SELECT s.event_date, f.utm_source AS source, COUNT(*) AS purchases,
       CAST(SUM(CAST(s.cart_total AS DECIMAL(28,2))) AS DOUBLE) AS revenue
FROM stg s JOIN session_first f USING (session_id) WHERE s.event_name = 'purchase' GROUP BY 1, 2
