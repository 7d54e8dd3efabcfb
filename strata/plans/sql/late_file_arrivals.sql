WITH b AS (
  SELECT batch_id, min(file_name) AS file_name, min(received_at) AS received_at FROM extract_lines GROUP BY batch_id
), d AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, '(?:sales_details_|cust_info_)([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date FROM b
)
SELECT batch_id, file_name, file_date, received_at,
       date_diff('microsecond', CAST(file_date + 1 AS TIMESTAMP), received_at) / 3600000000.0 AS delay_hours
FROM d WHERE file_date IS NOT NULL AND date_diff('microsecond', CAST(file_date + 1 AS TIMESTAMP), received_at) / 3600000000.0 > 24
