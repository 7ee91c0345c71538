WITH months AS (
    SELECT strftime(unnest(generate_series(DATE '2020-01-01', DATE '2021-03-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
),
accounts AS (
    SELECT month, sum(amount) AS balance,
        sum(amount) FILTER (credit_month = month AND amount > 0) AS granted,
        sum(-amount) FILTER (credit_month = month AND amount < 0) AS spent
    FROM months LEFT JOIN (FROM credit_logs WHERE user_id IS NOT NULL) ON credit_month <= month
    GROUP BY month, user_id
)
SELECT month, coalesce(sum(granted), 0)::DECIMAL(18, 2) AS granted, coalesce(sum(spent), 0)::DECIMAL(18, 2) AS spent,
    sum(greatest(balance, 0))::DECIMAL(18, 2) AS liability, count(*) FILTER (balance > 0) AS n_holders,
    sum(greatest(-balance, 0))::DECIMAL(18, 2) AS overdrawn
FROM accounts
GROUP BY month
