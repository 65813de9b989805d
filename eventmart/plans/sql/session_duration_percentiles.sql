-- uses: stg session_first
SELECT source, COUNT(*) AS sessions,
       MAX(duration_s) FILTER (WHERE pos = CEIL(0.5 * n)) AS median_s,
       MAX(duration_s) FILTER (WHERE pos = CEIL(0.9 * n)) AS p90_s
FROM (SELECT source, duration_s, row_number() OVER (PARTITION BY source ORDER BY duration_s) AS pos,
             COUNT(*) OVER (PARTITION BY source) AS n
      FROM (SELECT s.session_id, f.utm_source AS source,
                   (epoch_ms(MAX(s.event_time)) - epoch_ms(MIN(s.event_time))) / 1000.0 AS duration_s
            FROM stg s JOIN session_first f USING (session_id) GROUP BY s.session_id, f.utm_source) d) r
GROUP BY source
