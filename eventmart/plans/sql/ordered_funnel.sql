-- uses: stg session_first ranked
SELECT f.utm_source AS source, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE fv IS NOT NULL) AS reached_view,
       COUNT(*) FILTER (WHERE fc IS NOT NULL) AS reached_cart,
       COUNT(*) FILTER (WHERE bought) AS reached_purchase
FROM (SELECT a.session_id, a.fv, a.fc,
             EXISTS (SELECT 1 FROM ranked r WHERE r.session_id = a.session_id AND r.event_name = 'purchase' AND r.pos > a.fc) AS bought
      FROM (SELECT v.session_id, v.fv,
                   (SELECT MIN(pos) FROM ranked r WHERE r.session_id = v.session_id AND r.event_name = 'add_to_cart' AND r.pos > v.fv) AS fc
            FROM (SELECT s.session_id, MIN(r.pos) FILTER (WHERE r.event_name = 'view_item') AS fv
                  FROM (SELECT DISTINCT session_id FROM stg) s LEFT JOIN ranked r USING (session_id)
                  GROUP BY s.session_id) v) a) x
JOIN session_first f USING (session_id)
GROUP BY f.utm_source
