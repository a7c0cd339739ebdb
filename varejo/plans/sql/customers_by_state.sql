-- Registered customers per cleaned state.
WITH reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions),
x AS (SELECT DISTINCT customer_id, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state FROM customers)
SELECT x.state, coalesce(reg.region, 'UNKNOWN') AS region, CAST(count(*) AS BIGINT) AS customer_count
FROM x LEFT JOIN reg ON x.state = reg.rstate
GROUP BY x.state, reg.region
