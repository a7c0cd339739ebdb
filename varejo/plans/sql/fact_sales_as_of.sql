WITH customer_versions AS (
WITH stated AS (
    SELECT DISTINCT customer_id, replaced_on, change_id, upper(customer_name) AS customer_name, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state FROM customer_history
    UNION ALL
    SELECT DISTINCT customer_id, NULL, NULL, upper(customer_name), upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) FROM customers
), spans AS (
    SELECT *, lag(replaced_on) OVER w AS since FROM stated
    WINDOW w AS (PARTITION BY customer_id ORDER BY replaced_on NULLS LAST, change_id NULLS LAST)
), marked AS (
    SELECT *, row_number() OVER w AS n, lag((customer_name, state)) OVER w AS previous, last_value(replaced_on) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ended
    FROM spans WHERE since IS NULL OR replaced_on IS NULL OR since <> replaced_on
    WINDOW w AS (PARTITION BY customer_id ORDER BY replaced_on NULLS LAST, change_id NULLS LAST)
), versions AS (
    SELECT *, lead(since, 1, ended) OVER (PARTITION BY customer_id ORDER BY n) AS until FROM marked
    WHERE n = 1 OR (customer_name, state) IS DISTINCT FROM previous
)
SELECT customer_id, customer_name, v.state, coalesce(region, 'UNKNOWN') AS region, strftime(since, '%Y%m%d') AS valid_from, strftime(until, '%Y%m%d') AS valid_to,
    row_number() OVER (ORDER BY customer_id, since NULLS FIRST) - 1 AS sk_customer_version
FROM versions v LEFT JOIN state_regions USING (state)
), product_versions AS (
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
), heads AS (
    SELECT DISTINCT sales_id, strftime(date, '%Y%m%d') AS date_key, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month, seller_id, customer_id FROM sales_orders
)
SELECT sk_customer_version, sk_product_version, c.state AS customer_state, coalesce(c.region, 'UNKNOWN') AS customer_region, p.price AS list_price,
    i.sales_id, i.product_id, h.seller_id, h.customer_id, p.category_id, p.supplier_id, h.date_key, h.year, h.quarter, h.month,
    i.quantity, i.price, (i.quantity * i.price)::DECIMAL(18, 2) AS subtotal
FROM sales_items i JOIN heads h USING (sales_id)
LEFT JOIN customer_versions c ON c.customer_id = h.customer_id AND h.date_key >= coalesce(c.valid_from, '') AND h.date_key < coalesce(c.valid_to, '9')
LEFT JOIN product_versions p ON p.product_id = i.product_id AND h.date_key >= coalesce(p.valid_from, '') AND h.date_key < coalesce(p.valid_to, '9')
