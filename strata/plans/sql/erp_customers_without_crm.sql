SELECT 'erp_cust_az12' AS source, e.cid FROM silver_demographics e
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
UNION ALL
SELECT 'erp_loc_a101', l.cid FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
