-- Sale lines with their exact subtotal.
SELECT sales_id, product_id, quantity, price, CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2)) AS subtotal FROM sales_items
