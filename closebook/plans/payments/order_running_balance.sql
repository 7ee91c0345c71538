SELECT p.id AS payment_id, partner_order_id, row_number() OVER in_order AS seq_no,
    (sum(amount) OVER in_order)::DECIMAL(18, 2) AS paid_so_far,
    (billed_amount - sum(amount) OVER in_order)::DECIMAL(18, 2) AS balance,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER in_order)) // 1000000 AS seconds_since_previous
FROM payments p JOIN orders o ON o.id = p.partner_order_id
WHERE created_at IS NOT NULL AND amount IS NOT NULL
WINDOW in_order AS (PARTITION BY partner_order_id ORDER BY created_at, p.id)
