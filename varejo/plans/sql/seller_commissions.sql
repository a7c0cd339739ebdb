-- Commission owed to every seller per period.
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
cm AS (SELECT a.*, upper(sl.seller_name) AS seller_name, sl.tx_commission, CAST(round(a.sales_amount * sl.tx_commission * 0.01, 2) AS DECIMAL(28,2)) AS commission FROM a JOIN sl ON a.seller_id = sl.seller_id)
SELECT grain, year, quarter, month, seller_id, seller_name, tx_commission,
       CAST(sales_amount AS DECIMAL(28,2)) AS sales_amount, commission FROM cm
