SELECT b.id, user_id, amount,
    coalesce(regexp_replace(COLUMNS(['reason', 'note']), '[\x00-\x1F]', '', 'g'), 'None'),
    partner_order_id, valid_till,
    coalesce(regexp_replace(created_by_name, '[\x00-\x1F]', '', 'g'), 'None') AS created_by_name,
    created_at,
    coalesce(regexp_replace(COLUMNS(['name', 'mobile']), '[\x00-\x1F]', '', 'g'), 'None')
FROM bonus_logs b LEFT JOIN customers c ON c.id = b.user_id LEFT JOIN profiles p ON p.id = c.profile_id
WHERE strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') = '2021-03'
