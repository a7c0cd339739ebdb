-- Every row of categories, typed as declared.
SELECT CAST(category_id AS BIGINT) AS category_id, CAST(category_name AS VARCHAR) AS category_name FROM categories
