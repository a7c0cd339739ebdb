-- Buyers per month of first sale, and how many of them buy in each later month.
WITH a AS (SELECT DISTINCT customer_id, year(date) * 12 + month(date) - 1 AS m FROM sales_orders
  WHERE date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
z AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(range(cohort, (SELECT max(m) FROM a) + 1)) AS m FROM z),
c AS (SELECT cohort, m, count(*) AS n FROM a JOIN f USING (customer_id) GROUP BY cohort, m)
SELECT CAST(g.cohort // 12 AS INTEGER) AS cohort_year, CAST(g.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(g.m - g.cohort AS INTEGER) AS months_later, cohort_size, coalesce(n, 0) AS active_customers,
       CAST(coalesce(n, 0) AS DOUBLE) / cohort_size AS share
FROM g LEFT JOIN c ON g.cohort = c.cohort AND g.m = c.m
