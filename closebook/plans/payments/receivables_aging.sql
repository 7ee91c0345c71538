WITH owed AS (
    SELECT o.id, customer_id, closed_date, DATE '2021-03-31' - closed_date::DATE AS age,
        billed_amount - coalesce(sum(amount) FILTER (created_at < '2021-04-01'), 0) AS unpaid
    FROM orders o LEFT JOIN payments p ON p.partner_order_id = o.id
    WHERE closed_date < '2021-04-01'
    GROUP BY o.id, customer_id, closed_date, billed_amount
)
SELECT coalesce(division, 'Unidentified') AS division,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_bucket,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    sum(unpaid)::DECIMAL(18, 2) AS outstanding, min(closed_date) AS oldest_closed
FROM owed LEFT JOIN winning_rules ON partner_order_id = id
WHERE unpaid > 0
GROUP BY ALL
