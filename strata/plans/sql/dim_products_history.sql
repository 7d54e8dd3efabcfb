SELECT * FROM dim_products_history
