-- Every row of customers, typed as declared.
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(customer_name AS VARCHAR) AS customer_name, CAST(state AS VARCHAR) AS state FROM customers
