-- Distinct customers per month once the whole stream has arrived.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM sales_orders WHERE date IS NOT NULL GROUP BY 1, 2
