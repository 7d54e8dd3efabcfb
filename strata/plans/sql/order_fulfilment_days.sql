SELECT date_trunc('month', order_date)::DATE AS month,
       count(shipping_date) AS ship_lines, avg(shipping_date - order_date) AS avg_days_to_ship,
       count(due_date) AS due_lines, avg(due_date - order_date) AS avg_days_to_due
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
