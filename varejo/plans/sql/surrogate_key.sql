-- Sale headers with a dense 0-based key by sales_id.
SELECT *, CAST(row_number() OVER (ORDER BY sales_id) - 1 AS BIGINT) AS sk FROM sales_orders
