-- Each category's share of the revenue of a customer region per period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
c AS (SELECT DISTINCT customer_id, customer_name, state FROM customers),
reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
x AS (SELECT sold.*, coalesce(reg.region, 'UNKNOWN') AS region FROM sold LEFT JOIN c ON sold.customer_id = c.customer_id LEFT JOIN reg ON upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) = reg.rstate),
p AS (SELECT DISTINCT product_id, category_id FROM products),
m AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, region, category_id, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue
  FROM x LEFT JOIN p ON x.product_id = p.product_id GROUP BY GROUPING SETS ((year, quarter, month, region, category_id), (year, quarter, region, category_id), (year, region, category_id))),
n AS (SELECT *, sum(revenue) OVER (PARTITION BY grain, year, quarter, month, region) AS total FROM m)
SELECT grain, year, quarter, month, region, n.category_id, upper(category_name) AS category_name, revenue,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM n LEFT JOIN categories c ON n.category_id = c.category_id
