WITH a AS (
  SELECT *, CASE WHEN customer_key IS NOT NULL THEN
              2025 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR (month(birthdate) = 1 AND day(birthdate) > 1) THEN 1 ELSE 0 END
            END AS age
  FROM fact_sales_enriched
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
            ELSE '60 and over' END AS age_band,
       count(*) AS lines, count(DISTINCT customer_key) AS customers, coalesce(sum(sales_amount), 0) AS total_sales
FROM a GROUP BY 1
