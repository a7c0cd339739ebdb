-- Each sale date as a yyyyMMdd key.
SELECT sales_id, date, strftime(date, '%Y%m%d') AS date_key FROM sales_orders
