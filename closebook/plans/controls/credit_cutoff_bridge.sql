WITH logs AS (
    SELECT amount, strftime(created_at, '%Y-%m') AS by_calendar,
        strftime(created_at - INTERVAL 6 HOUR, '%Y-%m') AS by_credit
    FROM bonus_logs
    WHERE created_at IS NOT NULL
),
months(month) AS (SELECT by_calendar FROM logs UNION SELECT by_credit FROM logs)
SELECT month,
    coalesce(sum(amount) FILTER (by_calendar = month), 0)::DECIMAL(18, 2) AS calendar_amount,
    count(*) FILTER (by_credit <> month) AS n_moved_out,
    coalesce(sum(amount) FILTER (by_credit <> month), 0)::DECIMAL(18, 2) AS moved_out,
    count(*) FILTER (by_calendar <> month) AS n_moved_in,
    coalesce(sum(amount) FILTER (by_calendar <> month), 0)::DECIMAL(18, 2) AS moved_in,
    coalesce(sum(amount) FILTER (by_credit = month), 0)::DECIMAL(18, 2) AS credit_amount
FROM months JOIN logs ON month IN (by_calendar, by_credit)
GROUP BY month
