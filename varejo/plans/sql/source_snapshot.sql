-- Rows landed per source table.
SELECT 'categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM categories
UNION ALL SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM suppliers
UNION ALL SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sellers
UNION ALL SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL SELECT 'sales_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders
UNION ALL SELECT 'sales_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_items
UNION ALL SELECT 'state_regions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM state_regions
