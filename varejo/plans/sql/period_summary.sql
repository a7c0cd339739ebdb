-- Revenue, units, sales and customers per period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL)
SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(DISTINCT sales_id) AS BIGINT) AS sales_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM sold GROUP BY GROUPING SETS ((year, quarter, month), (year, quarter), (year))
