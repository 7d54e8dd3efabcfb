WITH delivered AS (
WITH prepared AS (
  SELECT batch_id, file_name, line_no, received_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM extract_lines WHERE starts_with(file_name, 'cust_info_')
), split AS (
  SELECT *, string_split(line, ',') AS f FROM prepared WHERE line_no <> 1 AND line <> ''
),
classified AS (
  SELECT *, CASE WHEN len(f) <> 7 THEN 'field_count' WHEN NOT ((f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)) AND (f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL))) THEN 'bad_value' END AS reason
  FROM split
)
SELECT batch_id, file_name, line_no, received_at,
       CAST(nullif(f[1], '') AS BIGINT) AS cst_id,
       nullif(f[2], '') AS cst_key,
       nullif(f[3], '') AS cst_firstname,
       nullif(f[4], '') AS cst_lastname,
       nullif(f[5], '') AS cst_marital_status,
       nullif(f[6], '') AS cst_gndr,
       CAST(strptime(nullif(f[7], ''), '%Y-%m-%d') AS DATE) AS cst_create_date
FROM classified WHERE reason IS NULL AND batch_id IN (
  SELECT batch_id FROM (
    SELECT batch_id, row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS n
    FROM (SELECT batch_id, min(file_name) AS file_name, min(received_at) AS received_at
          FROM extract_lines WHERE starts_with(file_name, 'cust_info_') GROUP BY batch_id) g
  ) r WHERE n = 1)

), candidates AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         0 AS src, CAST(NULL AS TIMESTAMP) AS arrived FROM crm_cust_info WHERE cst_id IS NOT NULL
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
         1, received_at FROM delivered WHERE cst_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, src DESC,
         arrived DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
         cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
  FROM candidates
)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM ranked WHERE rn = 1
