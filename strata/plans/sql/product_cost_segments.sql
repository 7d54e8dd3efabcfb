SELECT CASE WHEN product_cost < 100 THEN 'below 100' WHEN product_cost < 500 THEN '100-499'
            WHEN product_cost < 1000 THEN '500-999' ELSE '1000 and above' END AS cost_band,
       count(*) AS products
FROM dim_products GROUP BY 1
