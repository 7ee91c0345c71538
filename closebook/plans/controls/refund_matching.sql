SELECT r.id AS refund_id, -r.amount AS refunded,
    CASE WHEN p.id IS NULL THEN 'none' WHEN p.amount = -r.amount THEN 'exact' ELSE 'latest' END AS match_kind,
    p.id AS payment_id, p.paid_month <> r.paid_month AS crosses_month
FROM (FROM payments WHERE amount < 0) r
LEFT JOIN (FROM payments WHERE amount > 0) p ON p.partner_order_id = r.partner_order_id AND p.created_at <= r.created_at
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.amount = -r.amount DESC, p.created_at DESC, p.id DESC) = 1
