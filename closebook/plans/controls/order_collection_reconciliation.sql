WITH compared AS (
    SELECT coalesce(o.id, p.partner_order_id) AS partner_order_id, o.id IS NOT NULL AS is_order,
        o.collection AS recorded,
        count(p.id) AS n_payments, coalesce(sum(p.amount), 0)::DECIMAL(18, 2) AS paid
    FROM orders o FULL JOIN payments p ON p.partner_order_id = o.id
    GROUP BY ALL
)
SELECT partner_order_id,
    CASE
        WHEN NOT is_order THEN 'no_order'
        WHEN recorded IS NULL THEN 'not_recorded'
        WHEN n_payments = 0 THEN 'no_payments'
        ELSE 'different'
    END AS issue,
    recorded, n_payments, paid, (coalesce(recorded, 0) - paid)::DECIMAL(18, 2) AS difference
FROM compared
WHERE NOT is_order OR coalesce(recorded, 0) <> paid
