-- Sale counts and header totals per period.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
x AS (SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month FROM s WHERE date IS NOT NULL)
SELECT CASE WHEN grouping(month) = 0 THEN 'MONTH' WHEN grouping(quarter) = 0 THEN 'QUARTER' ELSE 'YEAR' END AS grain, year, quarter, month, CAST(count(DISTINCT sales_id) AS BIGINT) AS sales_count,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price_sum
FROM x GROUP BY GROUPING SETS ((year, quarter, month), (year, quarter), (year))
