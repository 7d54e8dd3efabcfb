WITH b AS (
  SELECT sls_sales AS s, sls_quantity AS q, sls_price AS p,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> abs(sls_price) * sls_quantity
              THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS ns,
         CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS np
  FROM crm_sales_details
), f AS (
  SELECT *, ns IS NOT NULL AND (s IS NULL OR ns <> s) AS repaired, ns IS NULL OR np IS NULL AS still_null FROM b
), x AS (
  SELECT 'sales_null' AS fault, * FROM f WHERE s IS NULL
  UNION ALL SELECT 'sales_not_positive', * FROM f WHERE s <= 0
  UNION ALL SELECT 'sales_mismatch', * FROM f WHERE s IS NOT NULL AND p IS NOT NULL AND q IS NOT NULL AND s > 0 AND s <> abs(p) * q
  UNION ALL SELECT 'price_null', * FROM f WHERE p IS NULL
  UNION ALL SELECT 'price_not_positive', * FROM f WHERE p <= 0
  UNION ALL SELECT 'quantity_null', * FROM f WHERE q IS NULL
  UNION ALL SELECT 'quantity_not_positive', * FROM f WHERE q <= 0
)
SELECT fault, count(*) AS rows, count(*) FILTER (WHERE repaired) AS repaired_sales,
       count(*) FILTER (WHERE still_null) AS still_null
FROM x GROUP BY fault
