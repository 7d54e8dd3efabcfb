WITH t AS (
  SELECT customer_key, count(DISTINCT order_number) AS orders,
         coalesce(sum(sales_amount), 0) AS total_sales, coalesce(sum(quantity), 0) AS total_quantity,
         count(DISTINCT product_key) AS products, min(order_date) AS first_order, max(order_date) AS last_order
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
), m AS (
  SELECT *, 12 * (year(last_order) - year(first_order)) + month(last_order) - month(first_order) AS lifespan
  FROM t
)
SELECT m.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS full_name,
       CAST(2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age,
       m.orders, m.total_sales, m.total_quantity, m.products, m.first_order, m.last_order,
       CAST(m.lifespan AS INTEGER) AS lifespan_months,
       CAST(12 * (2025 - year(m.last_order)) + 1 - month(m.last_order) AS INTEGER) AS recency_months,
       m.total_sales / nullif(m.orders, 0) AS avg_order_value,
       CASE WHEN coalesce(m.lifespan, 0) = 0 THEN CAST(m.total_sales AS DOUBLE) ELSE m.total_sales / m.lifespan END AS avg_monthly_spend
FROM m LEFT JOIN dim_customers c ON m.customer_key = c.customer_key
