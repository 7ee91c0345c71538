WITH laid_out AS (
    SELECT id, created_at, amount, (sum(amount) OVER (ORDER BY created_at, id))::DECIMAL(18, 2) AS cumulative
    FROM payments
    WHERE created_at IS NOT NULL AND amount > 0
),
points AS (
    SELECT unnest(generate_series(12500, floor(max(cumulative))::BIGINT, 25000))::DECIMAL(18, 2) AS point FROM laid_out
)
SELECT id AS payment_id, created_at, amount, cumulative, count(*) AS n_points
FROM points ASOF JOIN laid_out ON point <= cumulative
GROUP BY ALL
