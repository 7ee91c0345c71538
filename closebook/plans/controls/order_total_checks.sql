WITH totals AS (
    SELECT served_month AS month, unnest(['discount', 'collection', 'due', 'sp_cost']) AS total_name,
        unnest([discount, collection, due, sp_cost]) AS stated,
        unnest([
            discount_platform + discount_partner,
            collected_sp + collected_platform,
            billed_amount - collection,
            sp_cost_service + sp_cost_additional + sp_cost_delivery
        ]) AS from_parts
    FROM orders
    WHERE closed_date IS NOT NULL
)
SELECT month, total_name,
    count(*) FILTER (stated = from_parts) AS n_agreeing,
    count(*) FILTER (stated <> from_parts) AS n_differing,
    count(*) FILTER (stated IS NULL OR from_parts IS NULL) AS n_incomplete,
    coalesce(sum(abs(stated - from_parts)), 0)::DECIMAL(18, 2) AS gap
FROM totals
GROUP BY ALL
