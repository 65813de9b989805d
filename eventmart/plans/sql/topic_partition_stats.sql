SELECT kafka_partition, COUNT(DISTINCT kafka_offset) AS messages,
       COUNT(*) - COUNT(DISTINCT kafka_offset) AS duplicate_rows, MIN(kafka_offset) AS min_offset, MAX(kafka_offset) AS max_offset,
       MAX(kafka_offset) - MIN(kafka_offset) + 1 - COUNT(DISTINCT kafka_offset) AS gaps,
       MIN(kafka_ts) AS first_ts, MAX(kafka_ts) AS last_ts
FROM clickstream GROUP BY kafka_partition
