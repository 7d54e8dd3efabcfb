WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d
)
SELECT customer_key, count(*) AS order_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_key
