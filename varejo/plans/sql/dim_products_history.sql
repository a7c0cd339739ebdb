WITH stated AS (
    SELECT DISTINCT product_id, replaced_on, change_id, upper(product_name) AS product_name, price, category_id, supplier_id FROM product_history
    UNION ALL
    SELECT DISTINCT product_id, NULL, NULL, upper(product_name), price, category_id, supplier_id FROM products
), spans AS (
    SELECT *, lag(replaced_on) OVER w AS since FROM stated
    WINDOW w AS (PARTITION BY product_id ORDER BY replaced_on NULLS LAST, change_id NULLS LAST)
), marked AS (
    SELECT *, row_number() OVER w AS n, lag((product_name, price, category_id, supplier_id)) OVER w AS previous, last_value(replaced_on) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ended
    FROM spans WHERE since IS NULL OR replaced_on IS NULL OR since <> replaced_on
    WINDOW w AS (PARTITION BY product_id ORDER BY replaced_on NULLS LAST, change_id NULLS LAST)
), versions AS (
    SELECT *, lead(since, 1, ended) OVER (PARTITION BY product_id ORDER BY n) AS until FROM marked
    WHERE n = 1 OR (product_name, price, category_id, supplier_id) IS DISTINCT FROM previous
)
SELECT product_id, product_name, price, category_id, supplier_id, strftime(since, '%Y%m%d') AS valid_from, strftime(until, '%Y%m%d') AS valid_to,
    row_number() OVER (ORDER BY product_id, since NULLS FIRST) - 1 AS sk_product_version
FROM versions
