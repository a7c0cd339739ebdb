-- The original fact's join conditions, as written.
WITH items AS (SELECT sales_id, product_id, CAST(row_number() OVER (ORDER BY sales_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) - 1 AS BIGINT) AS sk_sales_items FROM sales_items),
dd AS (SELECT CAST(row_number() OVER (ORDER BY sales_id) - 1 AS BIGINT) AS sk_date FROM (SELECT DISTINCT sales_id FROM sales_orders)),
se AS (SELECT DISTINCT seller_id FROM sellers),
cu AS (SELECT DISTINCT customer_id FROM customers),
ca AS (SELECT DISTINCT category_id FROM categories),
sp AS (SELECT DISTINCT supplier_id FROM suppliers),
kse AS (SELECT CAST(row_number() OVER (ORDER BY seller_id) - 1 AS BIGINT) AS sk_state_seller FROM se),
ksu AS (SELECT CAST(row_number() OVER (ORDER BY supplier_id) - 1 AS BIGINT) AS sk_state_supplier FROM sp),
kcu AS (SELECT CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS sk_state_customer FROM cu)
SELECT i.sk_sales_items, i.sales_id, i.product_id, dd.sk_date, se.seller_id, cu.customer_id,
       ca.category_id, sp.supplier_id, kse.sk_state_seller, ksu.sk_state_supplier, kcu.sk_state_customer
FROM items i
JOIN dd ON i.sales_id - 1 = dd.sk_date
JOIN se ON i.sales_id = se.seller_id
JOIN cu ON i.sales_id = cu.customer_id
JOIN ca ON i.product_id = ca.category_id
JOIN sp ON i.product_id = sp.supplier_id
JOIN kse ON se.seller_id - 1 = kse.sk_state_seller
JOIN ksu ON sp.supplier_id - 1 = ksu.sk_state_supplier
JOIN kcu ON cu.customer_id - 1 = kcu.sk_state_customer
