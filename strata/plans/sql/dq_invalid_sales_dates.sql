WITH v AS (
  SELECT *,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS od,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sd,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS dd
  FROM crm_sales_details
), r AS (
  SELECT *, CASE WHEN od IS NULL THEN 'order_invalid' WHEN sd IS NULL THEN 'ship_invalid'
                 WHEN dd IS NULL THEN 'due_invalid' WHEN od > sd THEN 'order_after_ship'
                 WHEN od > dd THEN 'order_after_due' END AS reason
  FROM v
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, reason
FROM r WHERE reason IS NOT NULL
