SELECT (3 - grouping(month) - grouping(division) - grouping(method))::INTEGER AS level, month, division, method,
    count(*) AS n_payments, count(DISTINCT partner_order_id) AS n_orders,
    sum(greatest(amount, 0))::DECIMAL(18, 2) AS received,
    sum(greatest(-amount, 0))::DECIMAL(18, 2) AS refunded,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS net
FROM (
    SELECT paid_month AS month, division, coalesce(lower(method), 'unknown') AS method, partner_order_id, amount
    FROM division_payments
    WHERE created_at IS NOT NULL
)
GROUP BY ROLLUP (month, division, method)
HAVING count(*) > 0
