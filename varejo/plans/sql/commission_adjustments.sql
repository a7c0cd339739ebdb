-- Each entry adds its line's commission and takes back what the entry before it added.
WITH e AS (
    SELECT *, CASE WHEN cancelled IS TRUE THEN 0 ELSE coalesce(quantity * price, 0) END AS amount
    FROM (SELECT DISTINCT * FROM late_items)
), changes AS (
    SELECT date_trunc('month', entered_at) AS due, sales_id, amount FROM e
    UNION ALL
    SELECT date_trunc('month', entered_at), lag(sales_id) OVER w, -lag(amount) OVER w
    FROM e WINDOW w AS (PARTITION BY line_id ORDER BY entered_at, entry_id)
)
SELECT year(due)::INT AS year, month(due)::INT AS month, seller_id,
    round(sum(amount * coalesce(tx_commission, 0) * 0.01), 2)::DECIMAL(28, 2) AS adjustment
FROM changes
JOIN (SELECT DISTINCT * FROM sales_orders) s USING (sales_id)
JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
WHERE s.date < due
GROUP BY ALL
HAVING adjustment <> 0
