WITH lines AS (
SELECT s.sls_ord_num AS order_number, h.version_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products_history h
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(h.product_number, ' '))
 AND h.valid_from <= s.sls_order_dt AND (h.valid_to IS NULL OR s.sls_order_dt <= h.valid_to)
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
),
marked AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, h.category, l.sales_amount, l.quantity, h.product_cost,
         coalesce(l.sales_amount IS NOT NULL AND l.quantity IS NOT NULL AND h.product_cost > 0, false) AS costed
  FROM lines l LEFT JOIN dim_products_history h USING (version_key)
),
totals AS (
  SELECT month, category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(sales_amount) FILTER (costed), 0) AS BIGINT) AS costed_sales,
         CAST(coalesce(sum(quantity * product_cost) FILTER (costed), 0) AS BIGINT) AS cost
  FROM marked GROUP BY month, category
)
SELECT *, costed_sales - cost AS margin, 100.0 * (costed_sales - cost) / nullif(costed_sales, 0) AS margin_pct FROM totals
