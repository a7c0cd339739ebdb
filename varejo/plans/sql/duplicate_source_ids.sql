-- Ids occurring in more than one row.
SELECT 'customers' AS table_name, customer_id AS id, CAST(count(*) AS BIGINT) AS row_count FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'suppliers', supplier_id, count(*) FROM suppliers GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'sellers', seller_id, count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'sales_orders', sales_id, count(*) FROM sales_orders GROUP BY sales_id HAVING count(*) > 1
