SELECT category, count(*) AS products, avg(product_cost) AS avg_cost FROM dim_products GROUP BY category
