SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
FROM fact_sales GROUP BY 1
