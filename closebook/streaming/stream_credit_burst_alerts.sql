SELECT user_id, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS n_grants, sum(amount)::DECIMAL(18, 2) AS granted
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM credit_logs)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0
GROUP BY ALL
HAVING count(*) >= 5
