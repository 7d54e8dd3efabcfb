WITH b AS (
  SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, coalesce(sum(sales_amount), 0) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
), s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
  FROM b
)
SELECT customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score * 100 + f_score * 10 + m_score AS rfm
FROM s
