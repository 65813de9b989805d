-- uses: stg newest_user dim_user newest_product dim_products checks
SELECT table_name, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
WHERE layer_order <= 6
   OR (layer_order <= 10 AND NOT EXISTS (SELECT 1 FROM checks c WHERE c.layer_order <= 6 AND c.severity = 'error' AND c.failures > 0))
   OR NOT EXISTS (SELECT 1 FROM checks c WHERE c.layer_order <= 10 AND c.severity = 'error' AND c.failures > 0)
