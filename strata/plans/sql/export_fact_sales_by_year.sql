SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM fact_sales
