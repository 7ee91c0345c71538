SELECT master_category_id, lower(order_media) AS order_media,
    coalesce(lower(location) IN (SELECT lower(name) FROM locations), false) AS location_known,
    count(DISTINCT o.id) AS n_orders, count(*) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount, max(created_at) AS last_paid_at
FROM orders o JOIN payments p ON p.partner_order_id = o.id
WHERE o.id NOT IN (SELECT id FROM rule_matches)
GROUP BY 1, 2, 3
