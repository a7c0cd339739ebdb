-- Customers with a cleaned state and its region.
WITH reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions)
SELECT customer_id, customer_name, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, coalesce(reg.region, 'UNKNOWN') AS region FROM customers LEFT JOIN reg ON upper(regexp_replace(customers.state, '^\s+|\s+$', '', 'g')) = reg.rstate
