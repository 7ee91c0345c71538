WITH cash AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY collector ORDER BY created_at) + INTERVAL 4 HOUR AS after_break
    FROM payments
    WHERE bucket = 'cod' AND created_at IS NOT NULL AND collector IS NOT NULL
),
shifts AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY collector ORDER BY created_at) AS shift_no FROM cash
)
SELECT collector, min(created_at) AS shift_start, max(created_at) AS shift_end, count(*) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM shifts
GROUP BY collector, shift_no
