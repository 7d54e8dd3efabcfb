SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS rows,
       min(customer_key) AS min_key, max(customer_key) AS max_key
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'product', upper(rtrim(product_number, ' ')), count(*), min(product_key), max(product_key)
FROM dim_products GROUP BY 2 HAVING count(*) > 1
