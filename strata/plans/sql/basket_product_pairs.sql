WITH items AS (
  SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL
), singles AS (
  SELECT product_key, count(*) AS n FROM items GROUP BY product_key
), pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_number IS NOT DISTINCT FROM b.order_number AND a.product_key < b.product_key
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.orders_together, sa.n AS orders_a, sb.n AS orders_b,
       p.orders_together / sa.n AS confidence_a_to_b
FROM pairs p JOIN singles sa ON sa.product_key = p.product_a JOIN singles sb ON sb.product_key = p.product_b
