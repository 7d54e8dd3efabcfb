SELECT cst_id, count(*) AS rows,
       count(DISTINCT (cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date)) AS distinct_versions,
       count(DISTINCT cst_create_date) AS distinct_dates
FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
