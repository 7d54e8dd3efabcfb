WITH lines AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sales_amount FROM fact_sales
),
known AS (
  SELECT customer_key, month, datediff('month', min(month) OVER c, month) AS age, coalesce(sum(sales_amount) OVER c, 0) AS spend
  FROM lines WHERE customer_key IS NOT NULL AND month IS NOT NULL
  WINDOW c AS (PARTITION BY customer_key ORDER BY month)
),
placed AS (
  SELECT DISTINCT customer_key, month, CASE WHEN age >= 12 AND spend > 5000 THEN 'VIP' WHEN age >= 12 THEN 'Regular' ELSE 'New' END AS segment
  FROM known
)
SELECT l.month, coalesce(p.segment, 'n/a') AS segment, count(DISTINCT l.customer_key) AS customers, CAST(sum(l.sales_amount) AS BIGINT) AS total_sales
FROM lines l LEFT JOIN placed p ON l.customer_key = p.customer_key AND l.month = p.month
GROUP BY 1, 2
