SELECT o.id, count(p.id) AS n_payments,
    coalesce(sum(amount) FILTER (bucket = 'cod'), 0)::DECIMAL(18, 2) AS cod,
    coalesce(sum(amount) FILTER (bucket = 'bkash'), 0)::DECIMAL(18, 2) AS bkash,
    coalesce(sum(amount) FILTER (bucket = 'online'), 0)::DECIMAL(18, 2) AS online,
    coalesce(sum(amount) FILTER (bucket = 'platform_credit'), 0)::DECIMAL(18, 2) AS platform_credit,
    coalesce(sum(amount) FILTER (bucket = 'platform_pay'), 0)::DECIMAL(18, 2) AS platform_pay,
    coalesce(sum(amount) FILTER (bucket = 'other'), 0)::DECIMAL(18, 2) AS other_methods,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM orders o LEFT JOIN payments p ON p.partner_order_id = o.id
GROUP BY o.id
