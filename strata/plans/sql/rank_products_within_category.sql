WITH t AS (
  SELECT d.product_key, d.category, coalesce(sum(f.sales_amount), 0) AS total_sales
  FROM dim_products d LEFT JOIN fact_sales f ON f.product_key = d.product_key
  GROUP BY d.product_key, d.category
)
SELECT product_key, category, total_sales,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS rank_in_category,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY category), 0) AS share_of_category
FROM t
