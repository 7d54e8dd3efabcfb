WITH c AS (
  SELECT category, coalesce(sum(sales_amount), 0) AS total_sales FROM fact_sales_enriched GROUP BY category
)
SELECT category, total_sales, 100.0 * total_sales / nullif(sum(total_sales) OVER (), 0) AS share_pct FROM c
