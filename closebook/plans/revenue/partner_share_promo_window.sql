WITH ruled AS (
    SELECT *, list_position([
        contains(service_id, '2392') AND sp_cost <> 0,
        contains(service_id, '3446') AND sp_cost <> 0,
        contains(service_id, '2392'),
        contains(service_id, '3446'),
        service_category_id <> 562,
        lower(order_code) = 'd-443541-154790',
        closed_date BETWEEN '2020-01-15' AND '2021-02-01',
        true
    ], true) AS rule_no
    FROM orders
    WHERE closed_date IS NOT NULL
)
SELECT id, rule_no,
    round(CASE rule_no
        WHEN 3 THEN gmv::DOUBLE * 6200 / 8700
        WHEN 4 THEN gmv::DOUBLE * 6800 / 10250
        WHEN 6 THEN 0
        WHEN 7 THEN gmv::DOUBLE * 31900 / 36900
        ELSE sp_cost_service + sp_cost_additional + sp_cost_delivery + discount_partner
    END, 4) AS sp_share
FROM ruled
