WITH sold AS (
    SELECT product_id, coalesce(sum(quantity * price), 0)::DECIMAL(28, 2) AS revenue
    FROM sales_items WHERE sales_id IN (SELECT sales_id FROM sales_orders WHERE date IS NOT NULL)
    GROUP BY product_id
), reached AS (
    SELECT *, sum(greatest(revenue, 0)) OVER () AS total, sum(revenue) OVER (ORDER BY revenue DESC) AS reached FROM sold
), counted AS (
    SELECT *, reached - revenue * count(*) OVER (PARTITION BY revenue) AS more FROM reached
)
SELECT product_id, product_name, revenue, CASE WHEN revenue > 0 THEN reached::DOUBLE / total::DOUBLE END AS cumulative_share,
    CASE WHEN revenue > 0 AND more * 100 < total * 80 THEN 'A' WHEN revenue > 0 AND more * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM counted LEFT JOIN (SELECT DISTINCT product_id, upper(product_name) AS product_name FROM products) USING (product_id)
