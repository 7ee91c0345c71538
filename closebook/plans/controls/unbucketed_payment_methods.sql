SELECT paid_month AS month, lower(method) AS method, count(*) AS n_payments,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount, known AS likely_method
FROM payments
LEFT JOIN unnest([
    'Cash On Delivery', 'Bkash', 'Cbl', 'Cheque', 'Partner_wallet', 'Ssl', 'Transfer', 'Bonus', 'Wallet', 'PlatformPay'
]) AS methods(known)
    ON lower(known) = lower(regexp_replace(regexp_replace(method, '[\x00-\x1F]', '', 'g'), '^ +| +$', '', 'g'))
WHERE bucket = 'other'
GROUP BY ALL
