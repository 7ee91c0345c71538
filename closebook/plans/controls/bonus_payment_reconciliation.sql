WITH entries AS (
    SELECT partner_order_id, amount AS payment, NULL AS spend FROM payments WHERE lower(method) = 'bonus' AND amount > 0
    UNION ALL
    SELECT partner_order_id, NULL, -amount FROM credit_logs WHERE amount < 0
)
SELECT partner_order_id,
    CASE WHEN count(spend) = 0 THEN 'no_spend' WHEN count(payment) = 0 THEN 'no_payment' ELSE 'different' END AS issue,
    count(payment) AS n_payments, coalesce(sum(payment), 0)::DECIMAL(18, 2) AS paid,
    count(spend) AS n_spends, coalesce(sum(spend), 0)::DECIMAL(18, 2) AS spent,
    (paid - spent)::DECIMAL(18, 2) AS difference
FROM entries
WHERE partner_order_id IS NOT NULL
GROUP BY partner_order_id
HAVING paid <> spent
