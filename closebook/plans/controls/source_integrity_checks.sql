WITH checks(check_name, n_checked, n_failed) AS (
    SELECT 'payment_repeated', count(*), count(*) - count(DISTINCT id) FROM partner_order_payments
    UNION ALL
    SELECT 'order_repeated', count(*), count(*) - count(DISTINCT id) FROM partner_order_report
    UNION ALL
    SELECT 'bonus_repeated', count(*), count(*) - count(DISTINCT id) FROM bonus_logs
    UNION ALL
    SELECT 'payment_without_order', count(*), count(*) - count(o.id)
    FROM payments p LEFT JOIN orders o ON o.id = p.partner_order_id
    UNION ALL
    SELECT 'payment_incomplete', count(*), count(*) FILTER (created_at IS NULL OR amount IS NULL) FROM payments
    UNION ALL
    SELECT 'order_key_shared', count(*), count(*) FILTER (users > 1)
    FROM (SELECT count(order_unique_id) OVER (PARTITION BY order_unique_id) AS users FROM orders)
    UNION ALL
    SELECT 'order_closed_before_created', count(*), count(*) FILTER (closed_date < created_date) FROM orders
    UNION ALL
    SELECT 'bonus_without_customer', count(*), count(*) - count(c.id)
    FROM credit_logs b LEFT JOIN customers c ON c.id = b.user_id
    UNION ALL
    SELECT 'customer_without_profile', count(*), count(*) - count(p.id)
    FROM customers c LEFT JOIN profiles p ON p.id = c.profile_id
)
SELECT *, n_failed = 0 AS passed FROM checks
