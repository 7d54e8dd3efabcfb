WITH f AS (
  SELECT s.sls_prd_key, s.sls_cust_id, d.product_key, c.customer_key
  FROM silver_sales s
  LEFT JOIN dim_products d ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(d.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
SELECT 'product' AS dimension, CASE WHEN sls_prd_key IS NULL THEN 'null_key' ELSE 'no_current_version' END AS reason,
       count(*) AS rows, count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS distinct_keys
FROM f WHERE product_key IS NULL GROUP BY 2
UNION ALL
SELECT 'customer', CASE WHEN sls_cust_id IS NULL THEN 'null_key' ELSE 'unknown_id' END,
       count(*), count(DISTINCT sls_cust_id)
FROM f WHERE customer_key IS NULL GROUP BY 2
