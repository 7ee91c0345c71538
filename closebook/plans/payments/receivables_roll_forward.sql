WITH order_months AS (
    SELECT id, sbu, served_month, coalesce(billed_amount, 0) AS bill,
        strftime(unnest(generate_series(DATE '2020-01-01', DATE '2021-03-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM orders
),
paid AS (SELECT partner_order_id AS id, paid_month, sum(amount) AS amount FROM payments GROUP BY ALL),
balances AS (
    SELECT sbu, month,
        CASE WHEN served_month = month THEN bill ELSE 0 END AS billed,
        coalesce(sum(amount) FILTER (paid_month = month), 0) AS collected,
        CASE WHEN served_month <= month THEN bill ELSE 0 END
            - coalesce(sum(amount) FILTER (paid_month <= month), 0) AS balance
    FROM order_months LEFT JOIN paid USING (id)
    GROUP BY id, sbu, month, served_month, bill
)
SELECT sbu, month, sum(billed)::DECIMAL(18, 2) AS billed, sum(collected)::DECIMAL(18, 2) AS collected,
    sum(greatest(balance, 0))::DECIMAL(18, 2) AS receivable, count(*) FILTER (balance > 0) AS n_owing,
    sum(greatest(-balance, 0))::DECIMAL(18, 2) AS advances
FROM balances
GROUP BY ALL
