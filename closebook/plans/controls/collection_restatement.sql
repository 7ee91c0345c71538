WITH sides AS (
    SELECT 'before' AS side, partner_order_id, created_at, amount FROM payments
    UNION ALL
    SELECT 'after', partner_order_id, created_at, amount FROM current_payments
),
totals AS (
    SELECT strftime(created_at, '%Y-%m') AS month, coalesce(division, 'Unidentified') AS division,
        count(*) FILTER (side = 'before') AS payments_before,
        count(*) FILTER (side = 'after') AS payments_after,
        coalesce(sum(amount) FILTER (side = 'before'), 0)::DECIMAL(18, 2) AS amount_before,
        coalesce(sum(amount) FILTER (side = 'after'), 0)::DECIMAL(18, 2) AS amount_after
    FROM sides LEFT JOIN winning_rules USING (partner_order_id)
    WHERE created_at < '2021-04-01'
    GROUP BY ALL
)
SELECT *, (amount_after - amount_before)::DECIMAL(18, 2) AS amount_change
FROM totals
WHERE payments_before <> payments_after OR amount_before <> amount_after
