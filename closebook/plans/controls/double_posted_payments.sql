WITH gaps AS (
    SELECT *, lag(id) OVER alike AS previous_id,
        coalesce(created_at <= lag(created_at) OVER alike + INTERVAL 600 SECOND, false) AS follows_closely
    FROM payments
    WHERE partner_order_id IS NOT NULL AND created_at IS NOT NULL AND method IS NOT NULL AND amount > 0
    WINDOW alike AS (PARTITION BY partner_order_id, amount, lower(method) ORDER BY created_at, id)
),
chains AS (
    SELECT *, count_if(NOT follows_closely) OVER (
        PARTITION BY partner_order_id, amount, lower(method) ORDER BY created_at, id
    ) AS chain_no
    FROM gaps
)
SELECT id AS payment_id, previous_id,
    first_value(id) OVER (PARTITION BY partner_order_id, amount, lower(method), chain_no ORDER BY created_at, id)
        AS first_id,
    partner_order_id, amount
FROM chains
QUALIFY follows_closely
