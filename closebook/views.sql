-- The views that the jobs' SQL statements share: each source without repeats, with a few derived columns.
WITH payments AS (
    SELECT DISTINCT *,
        strftime(created_at, '%Y-%m') AS paid_month,
        nullif(lower(regexp_replace(regexp_replace(created_by_name, '[\x00-\x1F]', '', 'g'), '^ +| +$', '', 'g')), '')
            AS collector,
        CASE
            WHEN lower(method) = 'cash on delivery' THEN 'cod'
            WHEN lower(method) = 'bkash' THEN 'bkash'
            WHEN lower(method) IN ('cbl', 'cheque', 'partner_wallet', 'ssl', 'transfer') THEN 'online'
            WHEN lower(method) IN ('bonus', 'wallet') THEN 'platform_credit'
            WHEN lower(method) = 'platformpay' THEN 'platform_pay'
            ELSE 'other'
        END AS bucket
    FROM partner_order_payments
),
orders AS (
    SELECT DISTINCT o.*,
        strftime(closed_date, '%Y-%m') AS served_month,
        coalesce(sbu, 'Others') AS sbu,
        coalesce(reported, false) AS reported
    FROM partner_order_report o LEFT JOIN business_units USING (master_category_id)
),
credit_logs AS (
    SELECT DISTINCT *, strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS credit_month FROM bonus_logs
),
rule_matches AS (
    SELECT o.id, o.gmv, r.rule_id, r.division
    FROM division_rules r
    LEFT JOIN locations l ON l.id = r.location_id
    JOIN orders o
        ON (r.master_category_id IS NULL OR r.master_category_id = o.master_category_id)
        AND (r.service_category_id IS NULL OR r.service_category_id = o.service_category_id)
        AND (r.media_equals IS NULL OR lower(r.media_equals) = lower(o.order_media))
        AND (r.media_contains IS NULL OR contains(lower(o.order_media), lower(r.media_contains)))
        AND (r.location_id IS NULL OR lower(l.name) = lower(o.location))
),
winning_rules AS (
    SELECT id AS partner_order_id, min(rule_id) AS rule_id, arg_min(division, rule_id) AS division
    FROM rule_matches
    GROUP BY id
),
division_payments AS (
    SELECT p.*, coalesce(division, 'Unidentified') AS division
    FROM payments p LEFT JOIN winning_rules USING (partner_order_id)
),
-- The orders after the change log has been applied.
current_orders AS (
    WITH last_changes AS (
        SELECT * FROM partner_order_changes
        QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT id, order_code, sp_id, status, master_category_id, closed_date, billed_amount, revenue,
        NULL::BIGINT AS last_change_id
    FROM orders
    WHERE id NOT IN (SELECT partner_order_id FROM last_changes)
    UNION ALL
    SELECT c.partner_order_id, o.order_code, o.sp_id, c.status, c.master_category_id, c.closed_date, c.billed_amount,
        c.revenue, c.change_id
    FROM last_changes c LEFT JOIN orders o ON o.id = c.partner_order_id
    WHERE c.op <> 'delete'
),
dump_lines AS (
    WITH split AS (
        SELECT line_id, [nullif(field, '\N') FOR field IN string_split(regexp_replace(line, '\r\z', ''), chr(9))] AS f
        FROM payment_dump_lines
    ),
    screened AS (
        SELECT line_id,
            CASE
                WHEN len(f) <> 7 THEN 'field_count'
                WHEN regexp_full_match(f[1], '[0-9]{1,18}') IS NOT TRUE THEN 'id'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'partner_order_id'
                WHEN (strftime(try_strptime(f[3], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[3]
                    AND length(f[3]) = 19 AND f[3] >= '0001') IS NOT TRUE THEN 'created_at'
                WHEN NOT regexp_full_match(f[7], '-?[0-9]{1,12}([.][0-9]{1,2})?') THEN 'amount'
            END AS reject_reason,
            CASE WHEN reject_reason IS NULL THEN f END AS good
        FROM split
    )
    SELECT line_id, reject_reason, good[1]::BIGINT AS id, good[2]::BIGINT AS partner_order_id,
        good[3]::TIMESTAMP AS created_at, good[4] AS created_by_name, good[5] AS transaction_type, good[6] AS method,
        good[7]::DECIMAL(14, 2) AS amount
    FROM screened
),
-- The payments after the dumps have been merged in.
current_payments AS (
    WITH last_lines AS (
        SELECT * FROM dump_lines WHERE reject_reason IS NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
    )
    SELECT id, partner_order_id, created_at, created_by_name, transaction_type, method, amount,
        CASE WHEN id IN (SELECT id FROM payments) THEN 'updated' ELSE 'inserted' END AS origin
    FROM last_lines
    UNION ALL
    SELECT id, partner_order_id, created_at, created_by_name, transaction_type, method, amount, 'snapshot'
    FROM payments
    WHERE id NOT IN (SELECT id FROM last_lines)
),
-- The row count and control total of every report in every month.
report_totals AS (
    WITH report_rows AS (
        SELECT 'Collection_method_with_collected_by' AS report, paid_month AS report_month, amount FROM payments
        UNION ALL
        SELECT 'FIN_Data', served_month, first(revenue ORDER BY id)
        FROM orders
        WHERE reported AND lower(order_media) NOT IN ('b2b', 'bondhu')
        GROUP BY served_month, order_unique_id
        UNION ALL
        SELECT 'Credit_Disbursement', strftime(created_at - INTERVAL 6 HOUR, '%Y-%m'), amount FROM bonus_logs
    )
    SELECT report, report_month, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
    FROM report_rows
    GROUP BY ALL
)
