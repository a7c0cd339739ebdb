-- Every row of sales_orders, typed as declared.
SELECT CAST(sales_id AS BIGINT) AS sales_id, CAST(date AS DATE) AS date, CAST(total_price AS DECIMAL(18,2)) AS total_price, CAST(customer_id AS BIGINT) AS customer_id, CAST(seller_id AS BIGINT) AS seller_id FROM sales_orders
