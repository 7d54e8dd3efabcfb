SELECT product_line, order_year, count(*) AS lines, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
FROM fact_sales_enriched GROUP BY product_line, order_year
