WITH v AS (
  SELECT prd_key, prd_start_dt, prd_end_dt, CAST(prd_start_dt AS DATE) AS start_date,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1 AS derived_end
  FROM crm_prd_info
), k AS (
  SELECT prd_key, count(*) AS versions,
         count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS export_end_before_start,
         count(*) FILTER (WHERE derived_end < start_date) AS derived_end_before_start,
         count(*) FILTER (WHERE derived_end IS NULL) AS open_versions
  FROM v GROUP BY prd_key
)
SELECT * FROM k WHERE export_end_before_start > 0 OR derived_end_before_start > 0 OR open_versions <> 1
