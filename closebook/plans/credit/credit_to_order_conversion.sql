WITH first_at_instant AS (
    SELECT id, customer_id, created_date, gmv FROM orders WHERE created_date IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY customer_id, created_date)
),
grants AS (
    SELECT credit_month AS month, coalesce(lower(reason), 'unknown') AS reason, amount, o.gmv,
        CASE WHEN o.created_date <= g.created_at + INTERVAL 720 HOUR THEN o.id END AS order_id
    FROM (FROM credit_logs WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0) g
    ASOF LEFT JOIN first_at_instant o ON o.customer_id = g.user_id AND g.created_at < o.created_date
),
brought AS (
    SELECT month, reason, sum(gmv) AS gmv
    FROM (SELECT DISTINCT month, reason, order_id, gmv FROM grants WHERE order_id IS NOT NULL)
    GROUP BY ALL
)
SELECT month, reason, count(*) AS n_grants, sum(amount)::DECIMAL(18, 2) AS granted, count(order_id) AS n_converted,
    count(DISTINCT order_id) AS n_orders, coalesce(max(brought.gmv), 0)::DECIMAL(18, 2) AS gmv
FROM grants LEFT JOIN brought USING (month, reason)
GROUP BY month, reason
