SELECT CAST(CASE grouping(category, subcategory, order_year) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       category, subcategory, order_year, count(*) AS lines, sum(sales_amount) AS total_sales
FROM fact_sales_enriched
GROUP BY ROLLUP (category, subcategory, order_year)
