-- Month-over-month revenue change.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
m AS (SELECT year, month, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue FROM sold GROUP BY year, month)
SELECT m.year, m.month, m.revenue, pm.revenue AS previous_revenue,
       CASE WHEN m.revenue IS NULL OR pm.revenue IS NULL OR pm.revenue = 0 THEN NULL
            ELSE CAST(m.revenue AS DOUBLE) / CAST(pm.revenue AS DOUBLE) - 1 END AS growth
FROM m LEFT JOIN m pm ON pm.year * 12 + pm.month = m.year * 12 + m.month - 1
