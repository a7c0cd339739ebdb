-- Products with every text column upper-cased.
SELECT product_id, upper(product_name) AS product_name, price, category_id, supplier_id FROM products
