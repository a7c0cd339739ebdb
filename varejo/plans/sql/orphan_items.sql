-- Sale lines whose sale or product is missing.
SELECT i.sales_id, i.product_id, i.quantity, i.price,
       i.sales_id NOT IN (SELECT sales_id FROM sales_orders) AS missing_sale,
       i.product_id NOT IN (SELECT product_id FROM products) AS missing_product
FROM sales_items i
WHERE i.sales_id NOT IN (SELECT sales_id FROM sales_orders)
   OR i.product_id NOT IN (SELECT product_id FROM products)
