-- Header totals against summed line subtotals.
WITH s AS (SELECT DISTINCT sales_id, date, total_price, customer_id, seller_id FROM sales_orders),
it AS (SELECT sales_id, sum(CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2))) AS items FROM sales_items GROUP BY sales_id)
SELECT s.sales_id, s.total_price, CAST(coalesce(it.items, 0) AS DECIMAL(28,2)) AS items_total,
       CAST(s.total_price - coalesce(it.items, 0) AS DECIMAL(28,2)) AS difference
FROM s LEFT JOIN it ON s.sales_id = it.sales_id
