WITH b AS (
  SELECT batch_id, min(file_name) AS file_name, min(received_at) AS received_at FROM extract_lines GROUP BY batch_id
), d AS (
  SELECT batch_id, count(*) AS data_lines FROM (
    SELECT batch_id, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM extract_lines
  ) x WHERE line_no <> 1 AND line <> '' GROUP BY batch_id
), c AS (
  SELECT * FROM (WITH prepared AS (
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
SELECT batch_id, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM classified GROUP BY batch_id) s
  UNION ALL SELECT * FROM (WITH prepared AS (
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
SELECT batch_id, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM classified GROUP BY batch_id) t
), r AS (
  SELECT b.*, CASE WHEN starts_with(file_name, 'sales_details_') THEN 'sales_details'
                   WHEN starts_with(file_name, 'cust_info_') THEN 'cust_info' ELSE 'other' END AS kind,
         coalesce(d.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted, coalesce(c.rejected, 0) AS rejected,
         row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) > 1 AS redelivery
  FROM b LEFT JOIN d USING (batch_id) LEFT JOIN c USING (batch_id)
)
SELECT batch_id, file_name, kind, received_at, data_lines,
       CASE WHEN kind = 'other' THEN 0 ELSE accepted END AS accepted,
       CASE WHEN kind = 'other' THEN data_lines ELSE rejected END AS rejected,
       redelivery
FROM r
