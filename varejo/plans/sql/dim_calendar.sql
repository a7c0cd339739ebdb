-- One row per day across the span of sale dates.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM sales_orders)
SELECT CAST(d AS DATE) AS date, strftime(d, '%Y%m%d') AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
