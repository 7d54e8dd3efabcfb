SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS dimension_rows
FROM dim_customers GROUP BY country
