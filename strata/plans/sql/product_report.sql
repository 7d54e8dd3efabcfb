WITH t AS (
  SELECT product_key, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
         coalesce(sum(sales_amount), 0) AS total_sales, coalesce(sum(quantity), 0) AS total_quantity,
         min(order_date) AS first_sale, max(order_date) AS last_sale
  FROM fact_sales_enriched WHERE product_key IS NOT NULL GROUP BY product_key
)
SELECT t.product_key, d.product_name, d.category, d.subcategory, d.product_cost,
       t.orders, t.customers, t.total_sales, t.total_quantity, t.first_sale, t.last_sale,
       CAST(12 * (year(t.last_sale) - year(t.first_sale)) + month(t.last_sale) - month(t.first_sale) AS INTEGER) AS lifespan_months,
       CAST(12 * (2025 - year(t.last_sale)) + 1 - month(t.last_sale) AS INTEGER) AS recency_months,
       t.total_sales / nullif(t.total_quantity, 0) AS avg_selling_price,
       t.total_sales / nullif(t.orders, 0) AS avg_order_revenue
FROM t LEFT JOIN dim_products d ON t.product_key = d.product_key
