-- One row per cleaned state with region and key.
WITH reg AS (SELECT DISTINCT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS rstate, region FROM state_regions),
st AS (
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state FROM state_regions UNION
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) FROM customers UNION
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) FROM sellers UNION
  SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) FROM suppliers)
SELECT st.state, coalesce(reg.region, 'UNKNOWN') AS region,
       CAST(row_number() OVER (ORDER BY st.state COLLATE C) - 1 AS BIGINT) AS sk_state
FROM st LEFT JOIN reg ON st.state = reg.rstate
WHERE st.state IS NOT NULL
