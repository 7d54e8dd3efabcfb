WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS month, avg(price) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL AND price IS NOT NULL GROUP BY 1
)
SELECT month, avg_price,
       avg(avg_price) OVER (ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM m
