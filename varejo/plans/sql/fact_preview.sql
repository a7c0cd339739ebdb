-- The first hundred fact rows by line key.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products),
items AS (SELECT sales_id, product_id, quantity, price, CAST(row_number() OVER (ORDER BY sales_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) - 1 AS BIGINT) AS sk_sales_items, CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2)) AS subtotal FROM sales_items),
dd AS (SELECT sales_id, CAST(row_number() OVER (ORDER BY sales_id) - 1 AS BIGINT) AS sk_date FROM s),
kse AS (SELECT seller_id, CAST(row_number() OVER (ORDER BY seller_id) - 1 AS BIGINT) AS sk_state_seller FROM (SELECT DISTINCT seller_id FROM sellers)),
ksu AS (SELECT supplier_id, CAST(row_number() OVER (ORDER BY supplier_id) - 1 AS BIGINT) AS sk_state_supplier FROM (SELECT DISTINCT supplier_id FROM suppliers)),
kcu AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS sk_state_customer FROM (SELECT DISTINCT customer_id FROM customers))
SELECT i.sk_sales_items, i.sales_id, i.product_id, dd.sk_date, s.seller_id, s.customer_id,
       p.category_id, p.supplier_id, kse.sk_state_seller, ksu.sk_state_supplier, kcu.sk_state_customer,
       strftime(s.date, '%Y%m%d') AS date_key, CAST(year(s.date) AS INTEGER) AS year,
       CAST(quarter(s.date) AS INTEGER) AS quarter, CAST(month(s.date) AS INTEGER) AS month,
       i.quantity, i.price, i.subtotal
FROM items i
INNER JOIN s ON i.sales_id = s.sales_id
INNER JOIN p ON i.product_id = p.product_id
LEFT JOIN dd ON s.sales_id = dd.sales_id
LEFT JOIN kse ON s.seller_id = kse.seller_id
LEFT JOIN ksu ON p.supplier_id = ksu.supplier_id
LEFT JOIN kcu ON s.customer_id = kcu.customer_id
ORDER BY i.sk_sales_items
LIMIT 100
