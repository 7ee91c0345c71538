WITH cells AS (
    SELECT 'partner_order_report' AS table_name, column_name, cell
    FROM partner_order_report UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_code, customer_name, master_category_name, service_category_name, service_id, services, order_media,
        order_portal, schedule_time, resource_name, sp_name, sp_mobile, location, promo,
        status, job_status, payment_status
    ))
    UNION ALL
    SELECT 'partner_order_payments', column_name, cell
    FROM partner_order_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        created_by_name, transaction_type, method
    ))
    UNION ALL
    SELECT 'bonus_logs', column_name, cell
    FROM bonus_logs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (reason, note, created_by_name))
    UNION ALL
    SELECT 'profiles', column_name, cell
    FROM profiles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (name, mobile, email))
),
cleaned AS (SELECT *, cell IS NULL AS is_null, regexp_replace(cell, '[\x00-\x1F]', '', 'g') AS clean FROM cells),
all_columns AS (
    SELECT 'partner_order_report' AS table_name, * FROM (DESCRIBE partner_order_report)
    UNION ALL
    SELECT 'partner_order_payments', * FROM (DESCRIBE partner_order_payments)
    UNION ALL
    SELECT 'bonus_logs', * FROM (DESCRIBE bonus_logs)
    UNION ALL
    SELECT 'profiles', * FROM (DESCRIBE profiles)
)
SELECT table_name, column_name,
    count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (cell <> clean) AS n_dirty,
    coalesce(sum(length(cell) - length(clean)), 0)::BIGINT AS n_removed,
    count(*) FILTER (length(clean) > 32767) AS n_oversize,
    max(length(clean))::INTEGER AS max_length
FROM all_columns LEFT JOIN cleaned USING (table_name, column_name)
WHERE column_type = 'VARCHAR'
GROUP BY ALL
