-- Products on no sale line.
WITH p AS (SELECT DISTINCT product_id, product_name, price, category_id, supplier_id FROM products)
SELECT product_id, upper(product_name) AS product_name, category_id, supplier_id, price
FROM p WHERE product_id NOT IN (SELECT product_id FROM sales_items)
