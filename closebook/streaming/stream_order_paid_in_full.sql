WITH running AS (
    SELECT partner_order_id, p.id, created_at, billed_amount,
        sum(amount) OVER (PARTITION BY partner_order_id ORDER BY created_at, p.id) AS paid,
        sum(amount) OVER (PARTITION BY partner_order_id) AS paid_in_all
    FROM payments p JOIN orders o ON o.id = p.partner_order_id
    WHERE created_at IS NOT NULL AND amount IS NOT NULL AND billed_amount > 0
)
SELECT partner_order_id, id AS payment_id, created_at AS paid_at, paid_in_all >= billed_amount AS still_paid
FROM running
WHERE paid >= billed_amount
QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY created_at, id) = 1
