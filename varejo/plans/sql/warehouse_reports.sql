SELECT 'revenue_total' AS report, grain, year, quarter, month, NULL::VARCHAR AS member, revenue::DECIMAL(28, 2) AS value FROM (
-- Revenue per year, quarter and month.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL)
SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue
FROM sold GROUP BY GROUPING SETS ((year, quarter, month), (year, quarter), (year))
)
UNION ALL
SELECT 'revenue_by_category' AS report, grain, year, quarter, month, category_id::VARCHAR AS member, revenue::DECIMAL(28, 2) AS value FROM (
-- Revenue per category per period.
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
r AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, category_id, sum(subtotal) AS revenue FROM x GROUP BY GROUPING SETS ((year, quarter, month, category_id), (year, quarter, category_id), (year, category_id)))
SELECT r.grain, r.year, r.quarter, r.month, r.category_id, upper(cat.category_name) AS category_name,
       CAST(r.revenue AS DECIMAL(28,2)) AS revenue
FROM r LEFT JOIN cat ON r.category_id = cat.category_id
)
UNION ALL
SELECT 'revenue_by_product' AS report, grain, year, quarter, month, product_id::VARCHAR AS member, revenue::DECIMAL(28, 2) AS value FROM (
-- Revenue per product per period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
r AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, product_id, sum(subtotal) AS revenue FROM sold GROUP BY GROUPING SETS ((year, quarter, month, product_id), (year, quarter, product_id), (year, product_id)))
SELECT r.grain, r.year, r.quarter, r.month, p.category_id, r.product_id, upper(p.product_name) AS product_name,
       CAST(r.revenue AS DECIMAL(28,2)) AS revenue
FROM r LEFT JOIN p ON r.product_id = p.product_id
)
UNION ALL
SELECT 'top_products' AS report, grain, year, quarter, month, product_id::VARCHAR AS member, units::DECIMAL(28, 2) AS value FROM (
-- Top ten products by units per period, ties kept.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
u AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, product_id, sum(quantity) AS units FROM sold GROUP BY GROUPING SETS ((year, quarter, month, product_id), (year, quarter, product_id), (year, product_id))),
r AS (SELECT *, rank() OVER (PARTITION BY grain, year, quarter, month ORDER BY units DESC NULLS LAST) AS rnk FROM u)
SELECT r.grain, r.year, r.quarter, r.month, r.product_id, upper(p.product_name) AS product_name,
       CAST(r.units AS BIGINT) AS units, CAST(r.rnk AS INTEGER) AS rank
FROM r LEFT JOIN p ON r.product_id = p.product_id
WHERE r.rnk <= 10
)
UNION ALL
SELECT 'top_seller_commissions' AS report, grain, year, quarter, month, seller_id::VARCHAR AS member, commission::DECIMAL(28, 2) AS value FROM (
-- Top ten sellers by commission per period, ties kept.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
sl AS (SELECT DISTINCT seller_id, seller_name, tx_commission, state FROM sellers),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
a AS (SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, sold.seller_id, sum(subtotal) AS sales_amount FROM sold JOIN sl ON sold.seller_id = sl.seller_id GROUP BY GROUPING SETS ((year, quarter, month, sold.seller_id), (year, quarter, sold.seller_id), (year, sold.seller_id))),
cm AS (SELECT a.*, upper(sl.seller_name) AS seller_name, sl.tx_commission, CAST(round(a.sales_amount * sl.tx_commission * 0.01, 2) AS DECIMAL(28,2)) AS commission FROM a JOIN sl ON a.seller_id = sl.seller_id),
r AS (SELECT *, rank() OVER (PARTITION BY grain, year, quarter, month ORDER BY commission DESC NULLS LAST) AS rnk FROM cm)
SELECT grain, year, quarter, month, seller_id, seller_name, commission, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 10
)
UNION ALL
SELECT 'active_suppliers_by_state' AS report, grain, year, quarter, month, state AS member, supplier_count::DECIMAL(28, 2) AS value FROM (
-- Distinct suppliers with sold products per state and period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products),
su AS (SELECT DISTINCT supplier_id, supplier_name, state FROM suppliers),
reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions),
sold AS (
  SELECT i.sales_id, i.product_id, i.quantity, i.price,
         CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal,
         CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter,
         CAST(month(s.date) AS INTEGER) AS month, s.customer_id, s.seller_id
  FROM sales_items i JOIN s ON i.sales_id = s.sales_id
  WHERE s.date IS NOT NULL),
x AS (SELECT su.supplier_id, sold.year, sold.quarter, sold.month, upper(regexp_replace(su.state, '^\s+|\s+$', '', 'g')) AS state FROM sold JOIN p ON sold.product_id = p.product_id JOIN su ON p.supplier_id = su.supplier_id)
SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, x.state, coalesce(any_value(reg.region), 'UNKNOWN') AS region,
       CAST(count(DISTINCT supplier_id) AS BIGINT) AS supplier_count
FROM x LEFT JOIN reg ON x.state = reg.rstate
GROUP BY GROUPING SETS ((year, quarter, month, x.state), (year, quarter, x.state), (year, x.state))
)
UNION ALL
SELECT 'active_customers_by_state' AS report, grain, year, quarter, month, state AS member, customer_count::DECIMAL(28, 2) AS value FROM (
-- Distinct buying customers per state and period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
c AS (SELECT DISTINCT customer_id, customer_name, state FROM customers),
reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions),
x AS (SELECT s.customer_id, CAST(year(s.date) AS INTEGER) AS year, CAST(quarter(s.date) AS INTEGER) AS quarter, CAST(month(s.date) AS INTEGER) AS month, upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) AS state FROM s JOIN c ON s.customer_id = c.customer_id WHERE s.date IS NOT NULL)
SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, x.state, coalesce(any_value(reg.region), 'UNKNOWN') AS region,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM x LEFT JOIN reg ON x.state = reg.rstate
GROUP BY GROUPING SETS ((year, quarter, month, x.state), (year, quarter, x.state), (year, x.state))
)
