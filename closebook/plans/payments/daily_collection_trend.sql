WITH daily AS (
    SELECT created_at::DATE AS paid_on,
        CASE bucket WHEN 'cod' THEN 'cash' WHEN 'platform_credit' THEN 'credit' ELSE 'other' END AS channel,
        sum(amount) AS paid
    FROM payments
    WHERE created_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT unnest(generate_series(min(paid_on), max(paid_on), INTERVAL 1 DAY))::DATE AS day FROM daily),
calendar AS (SELECT day, day - INTERVAL 1 MONTH AS month_ago, unnest(['cash', 'credit', 'other']) AS channel FROM days)
SELECT day, channel,
    coalesce(sum(paid) FILTER (paid_on = day), 0)::DECIMAL(18, 2) AS amount,
    coalesce(sum(paid) FILTER (paid_on BETWEEN day - 6 AND day), 0)::DECIMAL(18, 2) AS sum_7d,
    coalesce(sum(paid) FILTER (paid_on BETWEEN day - 27 AND day), 0)::DECIMAL(18, 2) AS sum_28d,
    coalesce(sum(paid) FILTER (paid_on BETWEEN date_trunc('month', day) AND day), 0)::DECIMAL(18, 2) AS month_to_date,
    coalesce(sum(paid) FILTER (paid_on BETWEEN date_trunc('month', month_ago) AND month_ago), 0)::DECIMAL(18, 2)
        AS previous_month_to_date
FROM calendar LEFT JOIN daily USING (channel)
GROUP BY day, channel
