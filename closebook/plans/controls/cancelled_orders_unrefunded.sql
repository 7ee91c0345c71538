SELECT o.id, o.cancelled_date,
    sum(greatest(amount, 0))::DECIMAL(18, 2) AS received,
    sum(greatest(-amount, 0))::DECIMAL(18, 2) AS refunded,
    sum(amount)::DECIMAL(18, 2) AS held,
    (SELECT min(s.id) FROM orders s WHERE s.closed_date IS NOT NULL AND s.order_unique_id = o.order_unique_id)
        AS served_as_id
FROM orders o JOIN payments p ON p.partner_order_id = o.id
WHERE o.cancelled_date IS NOT NULL AND o.closed_date IS NULL
GROUP BY o.id, o.cancelled_date, o.order_unique_id
HAVING sum(amount) > 0
