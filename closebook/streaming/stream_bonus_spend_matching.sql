SELECT p.id AS payment_id, p.partner_order_id, p.amount, count(b.id) AS n_matches, min(b.id) AS log_id
FROM payments p
LEFT JOIN credit_logs b
    ON b.partner_order_id = p.partner_order_id AND b.amount = -p.amount
    AND b.created_at BETWEEN p.created_at - INTERVAL 10 MINUTE AND p.created_at + INTERVAL 10 MINUTE
WHERE lower(p.method) = 'bonus' AND p.amount > 0 AND p.created_at IS NOT NULL AND p.partner_order_id IS NOT NULL
GROUP BY ALL
