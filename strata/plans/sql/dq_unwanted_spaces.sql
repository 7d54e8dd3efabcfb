SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(cst_key) AS non_null,
       count(*) FILTER (WHERE cst_key <> trim(cst_key, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS blank
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(cst_firstname) AS non_null,
       count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS blank
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(cst_lastname) AS non_null,
       count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS blank
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(cst_marital_status) AS non_null,
       count(*) FILTER (WHERE cst_marital_status <> trim(cst_marital_status, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS blank
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(cst_gndr) AS non_null,
       count(*) FILTER (WHERE cst_gndr <> trim(cst_gndr, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS blank
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(prd_key) AS non_null,
       count(*) FILTER (WHERE prd_key <> trim(prd_key, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS blank
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(prd_nm) AS non_null,
       count(*) FILTER (WHERE prd_nm <> trim(prd_nm, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS blank
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(prd_line) AS non_null,
       count(*) FILTER (WHERE prd_line <> trim(prd_line, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS blank
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(sls_ord_num) AS non_null,
       count(*) FILTER (WHERE sls_ord_num <> trim(sls_ord_num, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS blank
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(sls_prd_key) AS non_null,
       count(*) FILTER (WHERE sls_prd_key <> trim(sls_prd_key, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS blank
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(cid) AS non_null,
       count(*) FILTER (WHERE cid <> trim(cid, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blank
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(gen) AS non_null,
       count(*) FILTER (WHERE gen <> trim(gen, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(gen, ' ') = '') AS blank
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(cid) AS non_null,
       count(*) FILTER (WHERE cid <> trim(cid, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blank
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(cntry) AS non_null,
       count(*) FILTER (WHERE cntry <> trim(cntry, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cntry, ' ') = '') AS blank
FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(id) AS non_null,
       count(*) FILTER (WHERE id <> trim(id, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(id, ' ') = '') AS blank
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(cat) AS non_null,
       count(*) FILTER (WHERE cat <> trim(cat, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(cat, ' ') = '') AS blank
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(subcat) AS non_null,
       count(*) FILTER (WHERE subcat <> trim(subcat, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(subcat, ' ') = '') AS blank
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(maintenance) AS non_null,
       count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')) AS with_outer_spaces,
       count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS blank
FROM erp_px_cat_g1v2
