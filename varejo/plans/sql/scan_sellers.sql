-- Every row of sellers, typed as declared.
SELECT CAST(seller_id AS BIGINT) AS seller_id, CAST(seller_name AS VARCHAR) AS seller_name, CAST(tx_commission AS DECIMAL(5,2)) AS tx_commission, CAST(state AS VARCHAR) AS state FROM sellers
