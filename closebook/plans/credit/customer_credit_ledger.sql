WITH balances AS (
    SELECT id, user_id, created_at, amount, sum(amount) OVER (PARTITION BY user_id ORDER BY created_at, id) AS balance
    FROM credit_logs
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
),
covered AS (
    SELECT *, balance - least(min(balance) OVER (PARTITION BY user_id ORDER BY created_at, id), 0) AS covered_balance
    FROM balances
)
SELECT id, user_id, balance::DECIMAL(18, 2) AS balance, covered_balance::DECIMAL(18, 2) AS covered_balance,
    greatest(-amount - lag(covered_balance, 1, 0) OVER in_order, 0)::DECIMAL(18, 2) AS uncovered
FROM covered
WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, id)
