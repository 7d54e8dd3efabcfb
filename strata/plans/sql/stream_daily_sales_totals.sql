WITH s AS (
WITH inc AS (
WITH prepared AS (
  SELECT batch_id, file_name, line_no, received_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM extract_lines WHERE starts_with(file_name, 'sales_details_')
), split AS (
  SELECT *, string_split(line, ',') AS f FROM prepared WHERE line_no <> 1 AND line <> ''
),
classified AS (
  SELECT *, CASE WHEN len(f) <> 9 THEN 'field_count' WHEN NOT ((f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)) AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)) AND (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)) AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))) THEN 'bad_value' END AS reason
  FROM split
)
SELECT batch_id, file_name, line_no,
       nullif(f[1], '') AS sls_ord_num,
       nullif(f[2], '') AS sls_prd_key,
       CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
       CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
       CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
       CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
       CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
       CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
       CAST(nullif(f[9], '') AS INTEGER) AS sls_price
FROM classified WHERE reason IS NULL AND batch_id IN (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS n
    FROM (SELECT batch_id, min(file_name) AS file_name, min(received_at) AS received_at
          FROM extract_lines WHERE starts_with(file_name, 'sales_details_') GROUP BY batch_id) g
  ) r WHERE n = 1)
)
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> abs(sls_price) * sls_quantity
                 THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM inc
)
SELECT sls_order_dt AS order_date, count(*) AS lines, sum(sls_sales) AS total_sales,
       sum(sls_quantity) AS total_quantity, count(DISTINCT sls_ord_num) AS orders
FROM s GROUP BY sls_order_dt
