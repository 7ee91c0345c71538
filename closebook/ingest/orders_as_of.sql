WITH applied AS (
    SELECT * FROM partner_order_changes WHERE changed_at <= '2021-04-20 16:00'
    QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
stored AS (SELECT DISTINCT * FROM partner_order_report)
SELECT *, NULL::BIGINT AS last_change_id FROM stored WHERE id NOT IN (SELECT partner_order_id FROM applied)
UNION ALL
SELECT o.* REPLACE (
        c.partner_order_id AS id, c.status AS status, c.master_category_id AS master_category_id,
        c.closed_date AS closed_date, c.billed_amount AS billed_amount, c.revenue AS revenue
    ),
    c.change_id
FROM applied c LEFT JOIN stored o ON o.id = c.partner_order_id
WHERE c.op <> 'delete'
