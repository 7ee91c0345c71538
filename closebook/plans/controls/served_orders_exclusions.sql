WITH filtered AS (
    SELECT *,
        CASE
            WHEN NOT reported THEN 'category'
            WHEN order_media IS NULL THEN 'no_media'
            WHEN lower(order_media) IN ('b2b', 'bondhu') THEN 'media'
        END AS dropped_for
    FROM orders
    WHERE closed_date IS NOT NULL
),
ranked AS (SELECT *, min(id) OVER (PARTITION BY served_month, order_unique_id, dropped_for) AS first_id FROM filtered)
SELECT served_month AS month,
    coalesce(dropped_for, CASE WHEN id > first_id THEN 'merged' ELSE 'reported' END) AS outcome,
    count(*) AS n_orders,
    coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
FROM ranked
GROUP BY ALL
