WITH t AS (
  SELECT customer_key, coalesce(sum(sales_amount), 0) AS total_sales,
         12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS lifespan
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment,
       count(*) AS customers, sum(total_sales) AS total_sales
FROM t GROUP BY 1
