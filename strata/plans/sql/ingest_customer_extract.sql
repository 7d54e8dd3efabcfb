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
FROM classified WHERE reason IS NULL
