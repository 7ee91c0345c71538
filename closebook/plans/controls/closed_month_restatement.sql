WITH sides AS (
    SELECT 'before' AS side, closed_date, master_category_id, revenue FROM orders
    UNION ALL
    SELECT 'after', closed_date, master_category_id, revenue FROM current_orders
),
totals AS (
    SELECT strftime(closed_date, '%Y-%m') AS month, coalesce(sbu, 'Others') AS sbu,
        count(*) FILTER (side = 'before') AS orders_before,
        count(*) FILTER (side = 'after') AS orders_after,
        coalesce(sum(revenue) FILTER (side = 'before'), 0)::DECIMAL(18, 2) AS revenue_before,
        coalesce(sum(revenue) FILTER (side = 'after'), 0)::DECIMAL(18, 2) AS revenue_after
    FROM sides LEFT JOIN business_units USING (master_category_id)
    WHERE closed_date < '2021-04-01'
    GROUP BY ALL
)
SELECT *, (revenue_after - revenue_before)::DECIMAL(18, 2) AS revenue_change
FROM totals
WHERE orders_before <> orders_after OR revenue_before <> revenue_after
