SELECT collector, day, count(*) AS n_payments, count(DISTINCT partner_order_id) AS n_orders,
    sum(cash)::DECIMAL(18, 2) AS amount, min(created_at) AS first_at, max(created_at) AS last_at,
    (sum(sum(cash)) OVER (PARTITION BY collector, paid_month ORDER BY day))::DECIMAL(18, 2) AS month_to_date
FROM (SELECT *, created_at::DATE AS day, coalesce(amount, 0) AS cash FROM payments)
WHERE created_at IS NOT NULL AND bucket = 'cod'
GROUP BY collector, paid_month, day
