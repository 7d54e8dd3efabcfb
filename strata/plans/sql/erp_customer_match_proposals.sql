WITH erp AS (
  SELECT 'erp_cust_az12' AS source, r.cid AS raw, CASE WHEN instr(upper(r.cid), 'AW') > 0 THEN substr(r.cid, instr(upper(r.cid), 'AW'), length(rtrim(r.cid, ' ')))
         ELSE substr(r.cid, 1, greatest(length(rtrim(r.cid, ' ')) - 1, 0)) END AS cid FROM erp_cust_az12 r
  UNION ALL
  SELECT 'erp_loc_a101', l.cid, replace(l.cid, '-', '') FROM erp_loc_a101 l
),
plain AS (
  SELECT DISTINCT source, trim(replace(upper(raw), '-', ''), ' ') AS number FROM erp e
  WHERE raw IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
),
lost AS (SELECT DISTINCT source, CASE WHEN instr(number, 'AW') > 0 THEN substr(number, instr(number, 'AW')) ELSE number END AS erp_number FROM plain),
free AS (
  SELECT s.source, c.cst_id, c.cst_key, upper(rtrim(c.cst_key, ' ')) AS key FROM silver_customers c, (VALUES ('erp_cust_az12'), ('erp_loc_a101')) s(source)
  WHERE cst_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM erp e WHERE e.source = s.source AND upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))
),
pairs AS (
  SELECT l.source, erp_number, cst_id, cst_key, levenshtein(erp_number, key) AS distance,
         min(levenshtein(erp_number, key)) OVER (PARTITION BY l.source, erp_number) AS least
  FROM lost l JOIN free f ON l.source = f.source
)
SELECT source, erp_number, cst_id AS customer_id, cst_key AS customer_number, CAST(distance AS INTEGER) AS distance,
       count(*) OVER (PARTITION BY source, erp_number) AS proposals
FROM pairs WHERE distance = least AND distance <= 2
