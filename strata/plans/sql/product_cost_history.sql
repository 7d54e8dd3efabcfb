SELECT version_key, product_number, product_key_full, valid_from, valid_to, product_cost,
       lag(product_cost) OVER (PARTITION BY product_number ORDER BY valid_from ASC NULLS FIRST, version_key ASC) AS previous_cost,
       product_cost - lag(product_cost) OVER (PARTITION BY product_number ORDER BY valid_from ASC NULLS FIRST, version_key ASC) AS cost_change
FROM dim_products_history
