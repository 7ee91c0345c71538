WITH served AS (
    SELECT *, upper(regexp_replace(promo, '^ +| +$', '', 'g')) AS code,
        customer_id IS NOT NULL AND row_number() OVER (PARTITION BY customer_id ORDER BY closed_date, id) = 1
            AS is_first
    FROM orders
    WHERE closed_date IS NOT NULL
),
codes AS (
    SELECT served_month AS month, code AS promo, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
        count(*) FILTER (is_first) AS n_first_orders,
        coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS gmv,
        coalesce(sum(discount_platform), 0)::DECIMAL(18, 2) AS discount_platform,
        coalesce(sum(discount_partner), 0)::DECIMAL(18, 2) AS discount_partner
    FROM served
    WHERE code <> ''
    GROUP BY ALL
)
SELECT *, (discount_platform + discount_partner)::DOUBLE / nullif(gmv, 0)::DOUBLE AS discount_rate FROM codes
