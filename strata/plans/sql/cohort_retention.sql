WITH cm AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort FROM cm
), sizes AS (
  SELECT cohort, count(DISTINCT customer_key) AS cohort_size FROM c GROUP BY cohort
)
SELECT c.cohort, CAST(12 * (year(c.month) - year(c.cohort)) + month(c.month) - month(c.cohort) AS INTEGER) AS month_offset,
       s.cohort_size, count(DISTINCT c.customer_key) AS active_customers
FROM c JOIN sizes s ON c.cohort = s.cohort
GROUP BY c.cohort, 2, s.cohort_size
