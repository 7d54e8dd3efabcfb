SELECT p.cat_id, count(*) AS versions, count(*) FILTER (WHERE p.prd_end_dt IS NULL) AS current_products
FROM silver_products p
WHERE p.cat_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY p.cat_id
