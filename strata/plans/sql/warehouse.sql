-- Silver and gold layers as plain SQL views over the six source tables.
-- Query bodies in this folder select from these names.
silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                      cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL) ranked
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, prd_key,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         substr(rtrim(prd_key, ' '), 7) AS sales_prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'S' THEN 'Other Sales'
              WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> abs(sls_price) * sls_quantity
                   THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
                   ELSE sls_price END AS INTEGER) AS sls_price,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT CASE WHEN instr(upper(cid), 'AW') > 0 THEN substr(cid, instr(upper(cid), 'AW'), length(rtrim(cid, ' ')))
              ELSE substr(cid, 1, greatest(length(rtrim(cid, ' ')) - 1, 0)) END AS cid,
         CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' END AS gen,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              ELSE trim(cntry, ' ') END AS cntry,
         TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
  FROM erp_px_cat_g1v2
),
integrated_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS martial_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), e.gen, 'n/a') AS gender,
         l.cntry AS country, e.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics e ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
              first_name NULLS FIRST, last_name NULLS FIRST, martial_status NULLS FIRST, gender NULLS FIRST,
              country NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM integrated_customers
),
categorised_products AS (
  SELECT p.*, k.cat, k.subcat, k.maintenance
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
),
current_products AS (
  SELECT prd_id AS product_id, sales_prd_key AS product_number, prd_nm AS product_name,
         cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
         prd_cost AS product_cost, prd_line AS product_line, prd_start_dt AS start_date
  FROM categorised_products
  WHERE prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
              product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
              subcategory NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST,
              product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM current_products
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, d.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products d ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(d.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
),
fact_sales_enriched AS (
  SELECT f.*, d.product_number, d.product_name, d.category, d.subcategory, d.product_line,
         c.customer_number, c.country, c.gender, c.birthdate,
         CAST(year(f.order_date) AS INTEGER) AS order_year
  FROM fact_sales f
  LEFT JOIN dim_products d ON f.product_key = d.product_key
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
),
dim_products_history AS (
  SELECT CAST(row_number() OVER (ORDER BY product_number NULLS FIRST, valid_from NULLS FIRST, product_id NULLS FIRST,
              product_key_full NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
              subcategory NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST, product_line NULLS FIRST,
              valid_to NULLS FIRST, is_current NULLS FIRST) AS BIGINT) AS version_key, *
  FROM (
    SELECT prd_id AS product_id, prd_key AS product_key_full, sales_prd_key AS product_number,
           prd_nm AS product_name, cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
           prd_cost AS product_cost, prd_line AS product_line, prd_start_dt AS valid_from,
           prd_end_dt AS valid_to, prd_end_dt IS NULL AS is_current
    FROM categorised_products) versions
)
