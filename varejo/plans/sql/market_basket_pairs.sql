-- Product pairs found together in at least 0.5 % of baskets.
WITH b AS (SELECT DISTINCT sales_id, product_id FROM sales_items),
n AS (SELECT count(DISTINCT sales_id) AS n FROM sales_items)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS baskets,
       CAST(count(*) AS DOUBLE) / (SELECT n FROM n) AS support
FROM b x JOIN b y ON x.sales_id = y.sales_id AND x.product_id < y.product_id
GROUP BY x.product_id, y.product_id
HAVING count(*) >= 0.005 * (SELECT n FROM n)
