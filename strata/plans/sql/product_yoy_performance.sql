WITH y AS (
  SELECT product_key, order_year, coalesce(sum(sales_amount), 0) AS current_sales
  FROM fact_sales_enriched WHERE product_key IS NOT NULL AND order_year IS NOT NULL
  GROUP BY product_key, order_year
), w AS (
  SELECT *, avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_key ORDER BY order_year) AS py_sales
  FROM y
)
SELECT product_key, order_year, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'above' WHEN current_sales - avg_sales < 0 THEN 'below' ELSE 'equal' END AS avg_flag,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'increase' WHEN current_sales - py_sales < 0 THEN 'decrease'
            WHEN current_sales - py_sales = 0 THEN 'no change' END AS py_flag
FROM w
