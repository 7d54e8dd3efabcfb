WITH arrivals AS (SELECT batch_id, file_name, min(received_at) AS received_at FROM extract_lines GROUP BY ALL),
firsts AS (
  SELECT batch_id, file_name, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS n FROM arrivals) r WHERE n = 1
),
lines AS (SELECT s.*, a.received_at FROM @incremental_sales_load AS s JOIN arrivals a ON s.batch_id = a.batch_id AND s.file_name = a.file_name),
records AS (SELECT c.* FROM @ingest_customer_extract AS c JOIN firsts f ON c.batch_id = f.batch_id AND c.file_name = f.file_name)
SELECT l.file_name, l.line_no, l.sls_ord_num, l.sls_cust_id, r.file_name AS customer_file, r.line_no AS customer_line_no,
       r.cst_firstname, r.cst_lastname, r.cst_create_date
FROM lines l LEFT JOIN records r
  ON l.sls_cust_id = r.cst_id AND r.received_at BETWEEN l.received_at AND l.received_at + INTERVAL 24 HOUR
