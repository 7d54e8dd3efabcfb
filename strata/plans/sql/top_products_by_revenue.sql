WITH t AS (
  SELECT product_key, coalesce(sum(sales_amount), 0) AS total_sales
  FROM fact_sales_enriched WHERE product_key IS NOT NULL GROUP BY product_key
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS top_rank,
         CAST(rank() OVER (ORDER BY total_sales ASC) AS INTEGER) AS bottom_rank
  FROM t
), s AS (
  SELECT 'top' AS side, * FROM r WHERE top_rank <= 10
  UNION ALL
  SELECT 'bottom' AS side, * FROM r WHERE bottom_rank <= 10
)
SELECT s.side, s.product_key, d.product_name, s.total_sales, s.top_rank, s.bottom_rank
FROM s LEFT JOIN dim_products d ON s.product_key = d.product_key
