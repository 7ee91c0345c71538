WITH priced AS (
    SELECT served_month AS month, sbu, gmv, revenue, round(revenue / 1.05)::BIGINT AS net,
        strftime(closed_date - INTERVAL 1 MONTH, '%Y-%m') AS month_before,
        CASE
            WHEN coalesce(sp_cost, 0) = 0 AND contains(service_id, '2392') THEN round(gmv::DOUBLE * 6200 / 8700, 2)
            WHEN coalesce(sp_cost, 0) = 0 AND contains(service_id, '3446') THEN round(gmv::DOUBLE * 6800 / 10250, 2)
            ELSE sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner
        END::DECIMAL(18, 2) AS share
    FROM orders
    WHERE closed_date IS NOT NULL
),
months AS (
    SELECT month, sbu, month_before, count(*) AS n_orders,
        coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS gmv,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS gr,
        coalesce(sum(net), 0)::BIGINT AS nr,
        coalesce(sum(share), 0)::DECIMAL(18, 2) AS partner_share,
        coalesce(sum(net - share), 0)::DECIMAL(18, 2) AS margin,
        count(*) - count(net - share) AS n_incomplete
    FROM priced
    GROUP BY ALL
)
SELECT m.* EXCLUDE (month_before), m.nr - earlier.nr AS nr_change
FROM months m LEFT JOIN months earlier ON earlier.sbu = m.sbu AND earlier.month = m.month_before
