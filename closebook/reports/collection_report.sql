WITH report AS (
    SELECT o.order_code, p.id AS payment_id, o.sp_id, o.sp_name, p.division AS divisions, o.order_first_created,
        o.closed_date AS order_close_date, p.created_at AS payment_date, p.created_by_name AS collected_by,
        o.payment_status, p.transaction_type, p.method, p.amount
    FROM division_payments p LEFT JOIN orders o ON o.id = p.partner_order_id
    WHERE p.paid_month = '2021-03'
)
SELECT regexp_replace(order_code, '[\x00-\x1F]', '', 'g') AS order_code, payment_id, sp_id,
    regexp_replace(COLUMNS(['sp_name', 'divisions']), '[\x00-\x1F]', '', 'g'),
    order_first_created, order_close_date, payment_date,
    regexp_replace(COLUMNS(['collected_by', 'payment_status', 'transaction_type', 'method']), '[\x00-\x1F]', '', 'g'),
    amount
FROM report
