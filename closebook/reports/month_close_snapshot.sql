WITH served AS (SELECT id FROM orders WHERE served_month = '2021-03'),
logs AS (SELECT * FROM bonus_logs WHERE strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') = '2021-03'),
holders AS (SELECT * FROM customers WHERE id IN (SELECT user_id FROM logs)),
landed (table_name, row_id) AS (
    SELECT 'partner_order_report', id FROM partner_order_report
    WHERE id IN (FROM served) OR id IN (SELECT partner_order_id FROM payments WHERE paid_month = '2021-03')
    UNION ALL
    SELECT 'partner_order_payments', id FROM partner_order_payments
    WHERE strftime(created_at, '%Y-%m') = '2021-03' OR partner_order_id IN (FROM served)
    UNION ALL SELECT 'bonus_logs', id FROM logs
    UNION ALL SELECT 'customers', id FROM holders
    UNION ALL SELECT 'profiles', id FROM profiles WHERE id IN (SELECT profile_id FROM holders)
    UNION ALL SELECT 'locations', id FROM locations
    UNION ALL SELECT 'division_rules', rule_id FROM division_rules
    UNION ALL SELECT 'business_units', master_category_id FROM business_units
)
SELECT table_name, row_id, count(*) AS n_rows FROM landed GROUP BY ALL
