WITH t AS (
  SELECT customer_key, coalesce(sum(sales_amount), 0) AS total_sales
  FROM fact_sales_enriched WHERE customer_key IS NOT NULL GROUP BY customer_key
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank FROM t
)
SELECT r.customer_key, c.customer_number, r.total_sales, r.rank
FROM r LEFT JOIN dim_customers c ON r.customer_key = c.customer_key
WHERE r.rank <= 10
