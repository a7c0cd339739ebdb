-- Every row of products, typed as declared.
SELECT CAST(product_id AS BIGINT) AS product_id, CAST(product_name AS VARCHAR) AS product_name, CAST(price AS DECIMAL(18,2)) AS price, CAST(category_id AS BIGINT) AS category_id, CAST(supplier_id AS BIGINT) AS supplier_id FROM products
