WITH versions AS (
  SELECT 'old' AS version, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity FROM silver_sales
  UNION ALL SELECT 'new', sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity FROM silver_sales
  UNION ALL SELECT 'old', sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity FROM @stream_sales_extract_to_silver AS daily
  UNION ALL SELECT 'new', sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity FROM @sales_upsert_from_deliveries AS merged
),
totals AS (
  SELECT version, date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders,
         count(DISTINCT customer_key) AS customers, sum(sls_sales) AS total_sales, sum(sls_quantity) AS total_quantity
  FROM versions s
  LEFT JOIN dim_products d ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(d.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
  GROUP BY ALL
)
SELECT n.month, n.lines, n.orders, n.customers, n.total_sales, n.total_quantity, o.total_sales AS previous_sales
FROM (SELECT * FROM totals WHERE version = 'new') n
LEFT JOIN (SELECT * FROM totals WHERE version = 'old') o ON n.month IS NOT DISTINCT FROM o.month
