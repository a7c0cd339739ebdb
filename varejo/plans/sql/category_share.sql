-- Category revenue and its share of the period total.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products),
cat AS (SELECT DISTINCT category_id, category_name FROM categories),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
x AS (SELECT sold.*, p.category_id FROM sold LEFT JOIN p ON sold.product_id = p.product_id),
r AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, category_id, sum(subtotal) AS revenue FROM x GROUP BY GROUPING SETS ((year, quarter, month, category_id), (year, quarter, category_id), (year, category_id))),
t AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, sum(subtotal) AS total FROM sold GROUP BY GROUPING SETS ((year, quarter, month), (year, quarter), (year)))
SELECT r.grain, r.year, r.quarter, r.month, r.category_id, upper(cat.category_name) AS category_name,
       CAST(r.revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN r.revenue IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(r.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM r LEFT JOIN cat ON r.category_id = cat.category_id
LEFT JOIN t ON r.grain = t.grain AND r.year = t.year
  AND r.quarter IS NOT DISTINCT FROM t.quarter AND r.month IS NOT DISTINCT FROM t.month
