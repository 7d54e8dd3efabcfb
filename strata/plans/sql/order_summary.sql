SELECT order_number, count(*) AS lines, min(customer_key) AS customer_key, min(order_date) AS order_date,
       sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity, count(DISTINCT product_key) AS distinct_products
FROM fact_sales GROUP BY order_number
