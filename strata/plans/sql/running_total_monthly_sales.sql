WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, sum(sales_amount) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, total_sales,
       sum(coalesce(total_sales, 0)) OVER (ORDER BY month) AS running_total,
       sum(coalesce(total_sales, 0)) OVER (PARTITION BY year(month) ORDER BY month) AS year_to_date
FROM m
