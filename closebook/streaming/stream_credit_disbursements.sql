SELECT credit_month AS month, user_id, count(*) AS n_logs,
    sum(greatest(amount, 0))::DECIMAL(18, 2) AS granted,
    sum(greatest(-amount, 0))::DECIMAL(18, 2) AS spent,
    regexp_replace(name, '[\x00-\x1F]', '', 'g') AS name,
    regexp_replace(mobile, '[\x00-\x1F]', '', 'g') AS mobile
FROM credit_logs b LEFT JOIN customers c ON c.id = b.user_id LEFT JOIN profiles p ON p.id = c.profile_id
WHERE created_at IS NOT NULL
GROUP BY ALL
