WITH f AS (
  SELECT customer_key, date_trunc('month', min(order_date))::DATE AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
), m AS (
  SELECT month, count(*) AS new_customers FROM f GROUP BY month
)
SELECT month, new_customers, sum(new_customers) OVER (ORDER BY month) AS cumulative_customers FROM m
