WITH all_lines AS (SELECT * FROM extract_lines UNION ALL SELECT * FROM catchup_lines),
files AS (
  SELECT file_name, batch_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS n
    FROM (SELECT file_name, batch_id, min(received_at) AS received_at FROM all_lines GROUP BY ALL) b) r WHERE n = 1
),
accepted AS (
WITH prepared AS (
  SELECT batch_id, file_name, line_no, received_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM all_lines WHERE starts_with(file_name, 'sales_details_')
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
FROM classified WHERE reason IS NULL
),
delivered AS (
  SELECT a.*, f.received_at, upper(rtrim(sls_prd_key, ' ')) AS product_number
  FROM accepted a JOIN files f ON a.file_name = f.file_name AND a.batch_id = f.batch_id
),
per_file AS (
  SELECT sls_ord_num AS order_number, product_number, file_name, received_at, count(*) AS lines,
         list_sort(list(DISTINCT concat_ws(',', coalesce(CAST(sls_cust_id AS VARCHAR), '-'), coalesce(CAST(sls_order_dt AS VARCHAR), '-'),
           coalesce(CAST(sls_ship_dt AS VARCHAR), '-'), coalesce(CAST(sls_due_dt AS VARCHAR), '-'), coalesce(CAST(sls_sales AS VARCHAR), '-'),
           coalesce(CAST(sls_quantity AS VARCHAR), '-'), coalesce(CAST(sls_price AS VARCHAR), '-')))) AS held
  FROM delivered WHERE sls_ord_num IS NOT NULL AND product_number IS NOT NULL GROUP BY ALL
)
SELECT order_number, product_number, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines,
       first(file_name ORDER BY received_at, file_name) AS first_file, count(DISTINCT held) > 1 AS differs
FROM per_file GROUP BY order_number, product_number HAVING count(*) > 1
