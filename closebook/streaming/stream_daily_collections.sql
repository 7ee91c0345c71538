SELECT created_at::DATE AS day, bucket AS method_bucket, count(*) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM payments
WHERE created_at IS NOT NULL
GROUP BY ALL
