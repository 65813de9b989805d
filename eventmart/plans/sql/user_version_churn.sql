-- uses: stg newest_user dim_user
SELECT user_id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
       MIN(valid_from) AS first_valid_from, MAX(valid_from) AS last_valid_from
FROM dim_user GROUP BY user_id
