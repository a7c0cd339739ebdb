-- Every row of sales_items, typed as declared.
SELECT CAST(sales_id AS BIGINT) AS sales_id, CAST(product_id AS BIGINT) AS product_id, CAST(quantity AS INTEGER) AS quantity, CAST(price AS DECIMAL(18,2)) AS price FROM sales_items
