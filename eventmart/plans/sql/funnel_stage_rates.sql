-- uses: stg newest_user dim_user
SELECT utm_source, v / t::DOUBLE AS view_rate, c / t::DOUBLE AS cart_rate, p / t::DOUBLE AS purchase_rate,
       CASE WHEN c > 0 THEN p / c::DOUBLE END AS cart_to_purchase
FROM (SELECT d.utm_source, COUNT(DISTINCT s.session_id) AS t,
             COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'view_item') AS v,
             COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'add_to_cart') AS c,
             COUNT(DISTINCT s.session_id) FILTER (WHERE s.event_name = 'purchase') AS p
      FROM stg s JOIN dim_user d ON s.client_id = d.client_id AND d.valid_to IS NULL
      GROUP BY d.utm_source) f
