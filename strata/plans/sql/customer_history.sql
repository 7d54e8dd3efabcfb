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
  FROM all_lines WHERE starts_with(file_name, 'cust_info_')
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
FROM classified WHERE reason IS NULL
),
versions AS (
  SELECT a.*, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY f.received_at DESC, cst_key NULLS FIRST,
         cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS n
  FROM accepted a JOIN files f ON a.file_name = f.file_name AND a.batch_id = f.batch_id WHERE cst_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY cst_id, cst_create_date NULLS FIRST) AS version_key,
       cst_id AS customer_id, cst_key AS customer_number,
       trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS martial_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS valid_to,
       lead(cst_id) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) IS NULL AS is_current
FROM versions WHERE n = 1
