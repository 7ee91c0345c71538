WITH months AS (
    SELECT sp_id, served_month AS month, first(sp_name ORDER BY closed_date DESC, id DESC) AS last_name,
        count(*) AS n_orders,
        coalesce(sum(sp_cost), 0)::DECIMAL(18, 2) AS earned,
        coalesce(sum(collected_sp), 0)::DECIMAL(18, 2) AS kept
    FROM orders
    WHERE closed_date IS NOT NULL AND sp_id IS NOT NULL
    GROUP BY ALL
)
SELECT sp_id, month, regexp_replace(last_name, '[\x00-\x1F]', '', 'g') AS sp_name, n_orders,
    (SELECT coalesce(sum(e.earned - e.kept), 0) FROM months e WHERE e.sp_id = m.sp_id AND e.month < m.month)
        ::DECIMAL(18, 2) AS opening_balance,
    earned, kept,
    (SELECT sum(e.earned - e.kept) FROM months e WHERE e.sp_id = m.sp_id AND e.month <= m.month)
        ::DECIMAL(18, 2) AS closing_balance
FROM months m
