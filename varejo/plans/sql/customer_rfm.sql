-- Recency, frequency and monetary value per buying customer.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
c AS (SELECT DISTINCT customer_id, customer_name, state FROM customers),
it AS (SELECT sales_id, sum(CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2))) AS amount FROM sales_items GROUP BY sales_id),
x AS (SELECT s.customer_id, s.sales_id, s.date, it.amount FROM s LEFT JOIN it ON s.sales_id = it.sales_id WHERE s.date IS NOT NULL AND s.customer_id IN (SELECT customer_id FROM c))
SELECT customer_id, max(date) AS last_purchase,
       CAST(date_diff('day', max(date), (SELECT max(date) FROM sales_orders)) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS monetary
FROM x GROUP BY customer_id
