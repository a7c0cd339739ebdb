-- Every row of suppliers, typed as declared.
SELECT CAST(supplier_id AS BIGINT) AS supplier_id, CAST(supplier_name AS VARCHAR) AS supplier_name, CAST(state AS VARCHAR) AS state FROM suppliers
