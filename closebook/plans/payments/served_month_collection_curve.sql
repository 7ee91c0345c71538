WITH billing AS (
    SELECT served_month, coalesce(sum(billed_amount), 0)::DECIMAL(18, 2) AS billed FROM orders GROUP BY ALL
),
lags AS (
    SELECT served_month, greatest(date_diff('month', closed_date, created_at), 0)::INTEGER AS lag_months,
        count(*) AS n_payments, sum(amount)::DECIMAL(18, 2) AS collected
    FROM orders o JOIN payments p ON p.partner_order_id = o.id
    WHERE closed_date IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
),
curve AS (
    SELECT *, (sum(collected) OVER (PARTITION BY served_month ORDER BY lag_months))::DECIMAL(18, 2) AS cumulative
    FROM lags
)
SELECT curve.*, billed, cumulative::DOUBLE / nullif(billed, 0)::DOUBLE AS collected_share
FROM curve JOIN billing USING (served_month)
