SELECT category, CAST(d.day AS DATE) AS day, count(DISTINCT upper(rtrim(product_number, ' '))) AS products,
       avg(CASE WHEN product_cost > 0 THEN product_cost END) AS avg_cost
FROM generate_series(DATE '2017-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(day)
JOIN dim_products_history h ON h.valid_from <= d.day AND (h.valid_to IS NULL OR h.valid_to >= d.day)
GROUP BY category, d.day
