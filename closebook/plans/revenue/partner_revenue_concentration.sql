WITH partners AS (
    SELECT sbu, sp_id, sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM orders
    WHERE closed_date IS NOT NULL AND sp_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_size AS "position", sum(revenue) OVER by_size AS through,
        sum(revenue) OVER (PARTITION BY sbu) AS whole
    FROM partners
    WHERE revenue > 0
    WINDOW by_size AS (PARTITION BY sbu ORDER BY revenue DESC, sp_id)
)
SELECT sbu, sp_id, revenue, "position", through::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN through - revenue < 0.80 * whole THEN 'A' WHEN through - revenue < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
