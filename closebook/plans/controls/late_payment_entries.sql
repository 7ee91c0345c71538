WITH entered AS (
    SELECT *, strftime(recorded_at, '%Y-%m') AS recorded_month, count(*) OVER (PARTITION BY paid_month) AS n_in_month
    FROM payments
    WHERE created_at IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT paid_month AS payment_month, recorded_month, count(*) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
    max(recorded_at::DATE - created_at::DATE)::INTEGER AS max_delay_days,
    count(*) / max(n_in_month) AS month_share
FROM entered
WHERE recorded_month > paid_month
GROUP BY paid_month, recorded_month
