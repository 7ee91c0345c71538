SELECT p.id AS payment_id, paid_month AS report_month,
    regexp_replace(order_code, '[\x00-\x1F]', '', 'g') AS order_code, sp_id,
    regexp_replace(division, '[\x00-\x1F]', '', 'g') AS divisions,
    regexp_replace(created_by_name, '[\x00-\x1F]', '', 'g') AS collected_by,
    regexp_replace(method, '[\x00-\x1F]', '', 'g') AS method, amount
FROM division_payments p LEFT JOIN orders o ON o.id = p.partner_order_id
WHERE created_at IS NOT NULL
