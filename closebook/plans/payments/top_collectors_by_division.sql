WITH collected AS (
    SELECT paid_month AS month, division, collector, count(*) AS n_payments, sum(amount)::DECIMAL(18, 2) AS amount
    FROM division_payments
    WHERE created_at IS NOT NULL AND amount IS NOT NULL AND collector IS NOT NULL
    GROUP BY ALL
)
SELECT month, division,
    (row_number() OVER (PARTITION BY month, division ORDER BY amount DESC, collector))::INTEGER AS "position",
    collector, n_payments, amount, (sum(amount) OVER (PARTITION BY month, division))::DECIMAL(18, 2) AS group_amount
FROM collected
QUALIFY "position" <= 5
