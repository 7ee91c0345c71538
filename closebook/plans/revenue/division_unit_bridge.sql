WITH cells AS (
    SELECT served_month AS month, sbu, coalesce(division, 'Unidentified') AS division, count(*) AS n_orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM orders LEFT JOIN winning_rules ON partner_order_id = id
    WHERE closed_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month, sbu), 0)::DOUBLE AS share_of_unit FROM cells
