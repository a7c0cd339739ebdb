-- One row per sale.
SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders
