-- The stored fact after incremental loads: the fact without keys.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products)
SELECT i.sales_id, i.product_id, s.seller_id, s.customer_id, p.category_id, p.supplier_id,
       strftime(s.date, '%Y%m%d') AS date_key, CAST(year(s.date) AS INTEGER) AS year,
       CAST(quarter(s.date) AS INTEGER) AS quarter, CAST(month(s.date) AS INTEGER) AS month,
       i.quantity, i.price, CAST(CAST(i.quantity AS DECIMAL(10,0)) * i.price AS DECIMAL(18,2)) AS subtotal
FROM sales_items i JOIN s ON i.sales_id = s.sales_id JOIN p ON i.product_id = p.product_id
