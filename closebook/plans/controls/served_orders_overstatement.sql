WITH covered AS (
    SELECT id AS partner_order_id, served_month AS month FROM orders
    WHERE reported AND lower(order_media) NOT IN ('b2b', 'bondhu') AND closed_date < '2021-04-01'
),
-- The raw rows of both sides are joined, as in the report.
counted AS (
    SELECT month, p.bucket, p.partner_order_id, p.id, p.amount AS once, sum(p.amount) AS as_reported
    FROM covered
    JOIN payments p USING (partner_order_id)
    JOIN partner_order_payments payment_copy ON payment_copy.id = p.id
    JOIN partner_order_report order_copy ON order_copy.id = p.partner_order_id
    WHERE p.bucket <> 'other'
    GROUP BY ALL
),
by_order AS (
    SELECT month, bucket, coalesce(sum(once), 0) AS once, coalesce(sum(as_reported), 0) AS as_reported
    FROM counted
    GROUP BY month, bucket, partner_order_id
)
SELECT month, bucket AS method_bucket, sum(as_reported)::DECIMAL(18, 2) AS reported,
    sum(once)::DECIMAL(18, 2) AS actual, sum(as_reported - once)::DECIMAL(18, 2) AS overstated,
    count(*) FILTER (as_reported <> once) AS n_orders_affected
FROM by_order
GROUP BY ALL
