-- Rule counts of the source checks.
SELECT 'customers' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS bad_rows FROM customers
UNION ALL SELECT 'suppliers' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT supplier_id) AS BIGINT) AS bad_rows FROM suppliers
UNION ALL SELECT 'sellers' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT seller_id) AS BIGINT) AS bad_rows FROM sellers
UNION ALL SELECT 'products' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT product_id) AS BIGINT) AS bad_rows FROM products
UNION ALL SELECT 'sales_orders' AS table_name, 'repeated_id' AS rule, CAST(count(*) - count(DISTINCT sales_id) AS BIGINT) AS bad_rows FROM sales_orders
UNION ALL SELECT 'products', 'null_category_id', CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products', 'orphan_category_id', CAST(count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)) AS BIGINT) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products', 'null_supplier_id', CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products', 'orphan_supplier_id', CAST(count(*) FILTER (WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)) AS BIGINT) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'sales_orders', 'null_customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL SELECT 'sales_orders', 'orphan_customer_id', CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) AS BIGINT) FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL SELECT 'sales_orders', 'null_seller_id', CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL SELECT 'sales_orders', 'orphan_seller_id', CAST(count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers)) AS BIGINT) FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL SELECT 'sales_items', 'null_sales_id', CAST(count(*) FILTER (WHERE sales_id IS NULL) AS BIGINT) FROM sales_items
UNION ALL SELECT 'sales_items', 'orphan_sales_id', CAST(count(*) FILTER (WHERE sales_id IS NOT NULL AND sales_id NOT IN (SELECT sales_id FROM sales_orders)) AS BIGINT) FROM sales_items
UNION ALL SELECT 'sales_items', 'null_product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM sales_items
UNION ALL SELECT 'sales_items', 'orphan_product_id', CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) AS BIGINT) FROM sales_items
