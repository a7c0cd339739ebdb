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
