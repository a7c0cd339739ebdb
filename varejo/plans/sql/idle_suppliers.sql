-- Suppliers none of whose products sold.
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
act AS (SELECT DISTINCT p.supplier_id FROM sold JOIN p ON sold.product_id = p.product_id WHERE p.supplier_id IS NOT NULL)
SELECT su.supplier_id, upper(su.supplier_name) AS supplier_name, upper(regexp_replace(su.state, '^\s+|\s+$', '', 'g')) AS state,
       coalesce(reg.region, 'UNKNOWN') AS region
FROM su LEFT JOIN reg ON upper(regexp_replace(su.state, '^\s+|\s+$', '', 'g')) = reg.rstate
WHERE su.supplier_id NOT IN (SELECT supplier_id FROM act)
