SELECT country, count(*) AS lines, count(DISTINCT customer_key) AS customers,
       sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity
FROM fact_sales_enriched GROUP BY country
