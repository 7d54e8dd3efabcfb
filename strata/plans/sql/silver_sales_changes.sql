WITH before_after AS (
  SELECT 1 AS n, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM @stream_sales_extract_to_silver AS daily
  UNION ALL
  SELECT -1, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
  FROM @sales_upsert_from_deliveries AS merged
),
different AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, sum(n) AS n
  FROM before_after GROUP BY ALL HAVING sum(n) <> 0
),
judged AS (
  SELECT *, sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
            AND min(n) OVER line < 0 AND max(n) OVER line > 0 AS updated
  FROM different WINDOW line AS (PARTITION BY sls_ord_num, upper(rtrim(sls_prd_key, ' ')))
)
SELECT CASE WHEN n > 0 AND updated THEN 'update_before' WHEN n > 0 THEN 'delete' WHEN updated THEN 'update_after' ELSE 'insert' END AS change,
       CAST(abs(n) AS BIGINT) AS copies,
       sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM judged
