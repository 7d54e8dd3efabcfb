WITH b AS (
  SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows, (SELECT count(*) FROM silver_customers) AS silver_rows, 'dim_customers' AS gold_table, (SELECT count(*) FROM dim_customers) AS gold_rows
  UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products), 'dim_products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales), 'fact_sales', (SELECT count(*) FROM fact_sales)
  UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics), NULL, NULL
  UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations), NULL, NULL
  UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories), NULL, NULL
)
SELECT table_name, bronze_rows, silver_rows, gold_table, gold_rows, bronze_rows - silver_rows AS dropped,
       CASE WHEN table_name = 'crm_sales_details' THEN gold_rows - silver_rows END AS multiplied
FROM b
