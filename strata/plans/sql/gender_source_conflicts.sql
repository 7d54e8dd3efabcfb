SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, e.gen AS erp_gender
FROM silver_customers c JOIN silver_demographics e ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' '))
WHERE c.cst_gndr <> 'n/a' AND e.gen IS NOT NULL AND c.cst_gndr <> e.gen
