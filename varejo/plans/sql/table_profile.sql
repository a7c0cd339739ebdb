-- Column profile of the sale headers.
SELECT 'sales_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(sales_id) AS BIGINT) AS null_count FROM sales_orders
UNION ALL SELECT 'date', 'date', count(*), count(*) - count(date) FROM sales_orders
UNION ALL SELECT 'total_price', 'decimal(18,2)', count(*), count(*) - count(total_price) FROM sales_orders
UNION ALL SELECT 'customer_id', 'bigint', count(*), count(*) - count(customer_id) FROM sales_orders
UNION ALL SELECT 'seller_id', 'bigint', count(*), count(*) - count(seller_id) FROM sales_orders
