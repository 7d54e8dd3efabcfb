WITH o AS (
  SELECT order_number, coalesce(sum(sales_amount), 0) AS v FROM fact_sales GROUP BY order_number
)
SELECT CASE WHEN v < 50 THEN 'under 50' WHEN v < 200 THEN '50-199' WHEN v < 1000 THEN '200-999'
            ELSE '1000 and above' END AS value_band,
       count(*) AS orders, sum(v) AS total_sales
FROM o GROUP BY 1
