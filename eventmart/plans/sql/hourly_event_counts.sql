-- uses: stg
SELECT date_trunc('hour', event_time) AS hour, event_name, COUNT(*) AS events FROM stg GROUP BY 1, 2
